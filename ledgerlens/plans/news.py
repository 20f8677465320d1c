"""News jobs: headlines out of stored listing pages, tagged by a fraud keyword taxonomy.

Only the page parse runs in Python (``mapInPandas``, Arrow batches); tagging, counting and
date mapping are JVM expressions. The taxonomy is a rule table read whole as one ordered array,
so tagging needs neither a join nor a shuffle.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import parse_news_date
from ledgerlens.functions.text import absolute_url, url_host
from ledgerlens.operators.html_cards import CARD_SCHEMA, CardRules, cards_mapper
from ledgerlens.sources.csv_files import write_csv
from ledgerlens.sources.tables import Tables

# Label stored with every scraped article.
SOURCE_LABEL = "inc42"

# Category given to headlines that match no keyword.
NOT_FRAUD = "not_fraud"


# Keywords are looked up by so many first letters.
FRAGMENT = 3


def fraud_classifier(keywords: DataFrame, default: str = NOT_FRAUD):
    """Column function: the category of the smallest priority with a keyword in the lower-cased text.

    Keywords match as written, as plain substrings; a NULL text gets the default. The keyword table,
    which people keep, is read whole and becomes one constant: an array of slots by the hash of a keyword's
    first letters. A text is tested only against the slots of its own fragments, so its cost hardly grows
    with the number of keywords.
    """
    order = ["priority", "fraud_type", "keyword"]
    start = F.when(F.length("keyword") >= FRAGMENT, F.hash(F.substring("keyword", 1, FRAGMENT)))
    rows = keywords.select(*order, start.alias("start")).distinct().orderBy(*order).collect()
    slots, short = [[] for _ in rows] or [[]], []
    for rank, row in enumerate(rows):
        rule = {"rank": rank, "fraud_type": row.fraud_type, "keyword": row.keyword}
        (short if row.start is None else slots[row.start % len(slots)]).append(rule)
    kind = "array<struct<rank:int, fraud_type:string, keyword:string>>"
    always, index = F.from_json(F.lit(json.dumps(short)), kind), F.from_json(F.lit(json.dumps(slots)), f"array<{kind}>")

    def classify(text: Column) -> Column:
        lowered = F.lower(text)
        fragments = F.array_distinct(F.regexp_extract_all(lowered, F.lit(f"(?s)(?=(.{{{FRAGMENT}}}))"), F.lit(1)))
        near = F.flatten(F.transform(fragments, lambda f: F.get(index, F.pmod(F.hash(f), F.lit(len(slots))))))
        matching = F.filter(F.concat(always, near), lambda rule: F.contains(lowered, rule["keyword"]))
        return F.coalesce(F.array_min(matching)["fraud_type"], F.lit(default))

    return classify


def page_cards(news_pages: DataFrame, rules: CardRules = CardRules()) -> DataFrame:
    """One row per card of every fetched page (NULL card for a page where no selector matches)."""
    ok = news_pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull()).select(
        "page_id", "fetched_at", "html"
    )
    return ok.mapInPandas(cards_mapper(rules), CARD_SCHEMA)


ARTICLE_COLUMNS = ["page_id", "card_no", "headline", "date", "url", "fraud_type", "source", "scraped_at"]


def build_headline_scrape(news_pages: DataFrame, keywords: DataFrame, rules: CardRules = CardRules()) -> DataFrame:
    classify = fraud_classifier(keywords)
    cards = page_cards(news_pages, rules).filter(F.col("has_title"))
    return cards.withColumnRenamed("fetched_at", "scraped_at").select(
        "page_id",
        F.col("card_no").cast("int").alias("card_no"),
        "headline",
        "date",
        "url",
        classify(F.col("headline")).alias("fraud_type"),
        F.lit(SOURCE_LABEL).alias("source"),
        "scraped_at",
    )


def news_headline_scrape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headlines, links and dates of stored listing pages, each tagged with a fraud type."""
    t = Tables(spark, tables_dir)
    return build_headline_scrape(t.news_pages, t.fraud_keywords)


def fraud_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headlines per fraud type over all pages, leaving out headlines that match no keyword."""
    a = news_headline_scrape(spark, tables_dir)
    return a.filter(F.col("fraud_type") != NOT_FRAUD).groupBy("fraud_type").agg(F.count(F.lit(1)).alias("headlines"))


def build_monthly_fraud_counts(articles: DataFrame) -> DataFrame:
    return (
        articles.filter(F.col("fraud_type") != NOT_FRAUD)
        .withColumn("report_month", parse_news_date("date"))
        .groupBy("report_month", "fraud_type")
        .agg(F.count(F.lit(1)).alias("headlines"))
    )


def monthly_fraud_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud headlines per month of the article date and fraud type."""
    return build_monthly_fraud_counts(news_headline_scrape(spark, tables_dir))


def news_date_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct article date text mapped to the first day of its month, or NULL."""
    a = news_headline_scrape(spark, tables_dir)
    texts = a.select(F.col("date").alias("date_text")).filter(F.col("date_text").isNotNull()).distinct()
    return texts.select("date_text", parse_news_date("date_text").alias("report_month"))


def build_article_catalogue(articles: DataFrame, news_pages: DataFrame) -> DataFrame:
    """One row per article: equal absolute links are one article, and so are equal headlines without a link.

    Headline and fraud type are those of the latest listing; ``report_month`` is the earliest month of its dates.
    """
    pages = news_pages.groupBy("page_id").agg(F.min("url").alias("page_url"))
    listed = articles.join(pages, "page_id", "left").withColumn("link", F.when(F.col("url") != "", absolute_url("url", "page_url")))
    latest = F.max_by(F.struct("headline", "fraud_type"), F.struct("scraped_at", -F.col("page_id"), -F.col("card_no")))
    return (
        listed.groupBy("link", F.when(F.col("link").isNull(), F.col("headline")).alias("unlinked"))
        .agg(
            latest.alias("latest"), F.min(parse_news_date("date")).alias("report_month"),
            F.min("scraped_at").alias("first_listed"), F.max("scraped_at").alias("last_listed"), F.count("*").alias("listings"),
        )
        .select("link", "latest.headline", "latest.fraud_type", "report_month", "first_listed", "last_listed", "listings")
    )


def article_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct article with its first and last listing, so that fetching a page again adds no coverage."""
    return build_article_catalogue(news_headline_scrape(spark, tables_dir), Tables(spark, tables_dir).news_pages)


def scrape_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing host: pages, failed and empty pages, cards, skipped cards, missing links and dates."""
    t = Tables(spark, tables_dir)
    pages = t.news_pages.select("page_id", "url", "http_status", "html")
    failed = (F.col("http_status") != 200) | F.col("http_status").isNull() | F.col("html").isNull()
    per_page = pages.select("page_id", url_host("url").alias("host"), failed.alias("failed"))
    cards = page_cards(t.news_pages).withColumn("report_month", parse_news_date("date"))
    card_stats = cards.groupBy("page_id").agg(
        F.max(F.col("selector").isNull().cast("int")).alias("empty"),
        F.count("card_no").alias("cards"),
        F.count_if(F.col("card_no").isNotNull() & ~F.col("has_title")).alias("skipped_cards"),
        F.count_if(F.col("has_title") & (F.col("url") == "")).alias("no_link"),
        F.count_if(F.col("has_title") & (F.col("date") == "unknown")).alias("unknown_date"),
        F.count_if(F.col("has_title") & F.col("report_month").isNull()).alias("unparsed_date"),
    )
    joined = per_page.join(card_stats, "page_id", "left")
    z = F.lit(0).cast("bigint")
    return joined.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("failed")).alias("failed_pages"),
        F.count_if(~F.col("failed") & (F.col("empty") == 1)).alias("empty_pages"),
        F.coalesce(F.sum("cards"), z).alias("cards"),
        F.coalesce(F.sum("skipped_cards"), z).alias("skipped_cards"),
        F.coalesce(F.sum("no_link"), z).alias("no_link"),
        F.coalesce(F.sum("unknown_date"), z).alias("unknown_date"),
        F.coalesce(F.sum("unparsed_date"), z).alias("unparsed_date"),
    )


def write_articles(articles: DataFrame, out_dir: str) -> int:
    """Write the articles as CSV with a header and as a JSON-lines backup; nothing when empty.

    Returns the number of articles written.
    """
    staged = articles.select(*ARTICLE_COLUMNS).persist()
    n = staged.count()
    if n:
        write_csv(staged, f"{out_dir}/articles_csv")
        staged.write.mode("overwrite").json(f"{out_dir}/articles_json")
    staged.unpersist()
    return n
