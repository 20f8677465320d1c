"""Card extraction, fraud tagging and news counts on small pages built here.

All pages and headlines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerlens.operators.html_cards import CardRules, extract_cards
from ledgerlens.plans import news
from ledgerlens.sources.tables import FRAUD_KEYWORDS, NEWS_PAGES

RULES = CardRules()

PAGE_POST = """<html><body>
<div class="post-content featured"><h2><a href="/a"><span>Ring</span> behind phishing wave</a></h2>
<time>  Mar 5, 2024 </time></div>
<div class="post-content"><p>no title here</p><a href="/b">x</a></div>
<div class="post-content"><a class="post-title" href="https://x.test/c">Shops adopt QR codes &amp; more</a>
<span class="date">5 March 2024</span></div>
<article><h2>ignored, post-content wins</h2></article>
</body></html>"""

PAGE_ARTICLE = """<html><body><article><h3>
   Payments hit a record
</h3><span class="date">2024-03-05</span></article><article><h2>UPI fraud traced to mule accounts<br>
</h2></article>"""

PAGE_NONE = "<html><body><p>nothing to see</p></body></html>"


def test_first_matching_selector_wins_and_cards_are_numbered():
    sel, cards = extract_cards(PAGE_POST, RULES)
    assert sel == 0
    assert [c[0] for c in cards] == [1, 2, 3]
    assert cards[0][1:] == (True, "Ringbehind phishing wave", "Mar 5, 2024", "/a")
    assert cards[1][1] is False
    assert cards[2][1:] == (True, "Shops adopt QR codes & more", "5 March 2024", "https://x.test/c")


def test_unclosed_tags_and_missing_links_and_dates():
    sel, cards = extract_cards(PAGE_ARTICLE, RULES)
    assert sel == 1
    assert cards[0][1:] == (True, "Payments hit a record", "2024-03-05", "")
    assert cards[1][1:] == (True, "UPI fraud traced to mule accounts", "unknown", "")


def test_page_without_cards():
    assert extract_cards(PAGE_NONE, RULES) == (None, [])


def _pages(spark):
    ts = dt.datetime(2024, 3, 6, 12, 0, 0)
    rows = [
        (1, "https://a.test/p/1", ts, 200, PAGE_POST),
        (2, "https://a.test/p/2", ts, 200, PAGE_ARTICLE),
        (3, "http://b.test/p/1", ts, 200, PAGE_NONE),
        (4, "http://b.test/p/2", ts, 503, None),
        (5, "https://a.test/p/1", ts, 200, PAGE_POST),
    ]
    return spark.createDataFrame(rows, NEWS_PAGES)


def _keywords(spark):
    rows = [
        ("phishing", 1, "phishing"), ("sim_swap", 2, "sim swap"), ("qr_fraud", 4, "qr code"),
        ("money_mule", 6, "mule account"), ("general_fraud", 7, "upi fraud"), ("money_mule", 6, "mule account"),
    ]
    return spark.createDataFrame(rows, FRAUD_KEYWORDS)


def test_scrape_tags_by_priority_and_keeps_refetched_pages(spark):
    a = news.build_headline_scrape(_pages(spark), _keywords(spark))
    got = sorted((r.page_id, r.card_no, r.fraud_type) for r in a.collect())
    assert got == [
        (1, 1, "phishing"), (1, 3, "qr_fraud"),
        (2, 1, "not_fraud"), (2, 2, "money_mule"),
        (5, 1, "phishing"), (5, 3, "qr_fraud"),
    ]
    counts = {r.fraud_type: r.headlines for r in
              a.filter(F.col("fraud_type") != "not_fraud").groupBy("fraud_type").count()
              .withColumnRenamed("count", "headlines").collect()}
    assert counts == {"phishing": 2, "qr_fraud": 2, "money_mule": 1}


def test_monthly_counts_group_null_months(spark):
    a = news.build_headline_scrape(_pages(spark), _keywords(spark))
    got = sorted(((r.report_month, r.fraud_type, r.headlines) for r in news.build_monthly_fraud_counts(a).collect()),
                 key=str)
    assert got == sorted([
        (dt.date(2024, 3, 1), "phishing", 2), (dt.date(2024, 3, 1), "qr_fraud", 2), (None, "money_mule", 1),
    ], key=str)


def test_classifier_default_for_null(spark):
    classify = news.fraud_classifier(_keywords(spark))
    df = spark.createDataFrame([(None,), ("SIM Swap ring behind phishing wave",)], "h string")
    assert [r.t for r in df.select(classify(F.col("h")).alias("t")).collect()] == ["not_fraud", "phishing"]


def test_articles_listed_several_times_are_one(spark):
    """The headlines are made up for the test."""
    at = lambda day: dt.datetime(2024, 5, day)
    pages = spark.createDataFrame([(1, "https://a.test/news/"), (2, "https://a.test/news/2/"), (3, None)], "page_id long, url string")
    articles = spark.createDataFrame(
        [
            (1, 0, "Ring found", "2024-05-02", "/x", "phishing", at(3)),
            (2, 1, "Ring found, later text", "2 hours ago", "../../x", "vishing", at(4)),
            (2, 0, "Ring found, newest text", "2024-04-30", "https://a.test/x", "loan", at(4)),
            (1, 1, "No link", "unknown", "", "not_fraud", at(3)),
            (2, 2, "No link", "unknown", "", "not_fraud", at(9)),
            (2, 3, "no link", "unknown", "", "not_fraud", at(4)),
            (3, 0, "Page without address", "unknown", "/x", "not_fraud", at(4)),
        ],
        "page_id long, card_no int, headline string, date string, url string, fraud_type string, scraped_at timestamp_ntz",
    )
    found = {tuple(r) for r in news.build_article_catalogue(articles, pages).collect()}
    assert found == {
        ("https://a.test/x", "Ring found, newest text", "loan", dt.date(2024, 4, 1), at(3), at(4), 3),
        (None, "No link", "not_fraud", None, at(3), at(9), 2),
        (None, "no link", "not_fraud", None, at(4), at(4), 1),
        ("/x", "Page without address", "not_fraud", None, at(4), at(4), 1),
    }


def test_many_keywords_match_as_if_tested_one_by_one(spark):
    """Random letters stand in for keywords and headlines."""
    rng = random.Random(5)
    letters = lambda low, high: "".join(rng.choice("abcdé₹😀 ") for _ in range(rng.randint(low, high)))
    rules = sorted({(rng.randint(1, 40), f"kind {rng.randrange(9)}", letters(4, 7)) for _ in range(3000)} | {(30, "short", "é₹"), (41, "shorter", "😀")})
    texts = [letters(0, 40) for _ in range(400)] + ["", None, "ÉÉ₹", "x😀", "xyz"]
    first = lambda text: next((kind for _, kind, word in rules if text is not None and word in text.lower()), news.NOT_FRAUD)
    classify = news.fraud_classifier(spark.createDataFrame(rules, "priority int, fraud_type string, keyword string"))
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select("n", classify(F.col("text")).alias("kind")).collect()
    found = {r.n: r.kind for r in rows}
    assert [found[n] for n in range(len(texts))] == [first(t) for t in texts]
    assert len(set(found.values())) > 5
    none = news.fraud_classifier(spark.createDataFrame([], "priority int, fraud_type string, keyword string"))
    assert {r[0] for r in spark.createDataFrame([("abc",), (None,)], "t string").select(none(F.col("t"))).collect()} == {news.NOT_FRAUD}
