"""CSV files that spreadsheet programs and other tools read without settings.

UTF-8 with a byte-order mark and a header row in every file, and commas between fields. A field that holds a comma, a quote
or a line break stands in double quotes, with inner ones doubled; a backslash means nothing. Nothing is trimmed, NULL is
an empty field, and numbers have no exponent, which other tools may show rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.versions import file_system

BYTE_ORDER_MARK = "\ufeff"
OPTIONS = {
    "header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "encoding": "UTF-8", "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def plain_number(value: Column) -> Column:
    """The shortest text that reads back as the same double, without an exponent."""
    text = value.cast("string")
    part = lambda group: F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", group)
    power = part(4).try_cast("int")
    fraction = F.regexp_replace(part(3), "^0$", "")
    digits = F.concat(part(2), fraction)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(digits, F.greatest(power + 1, F.length(digits)), "0")
    large = F.concat(F.left(whole, power + 1), F.when(F.length(digits) > power + 1, F.concat(F.lit("."), F.substring(digits, power + 2, F.length(digits)))).otherwise(""))
    return F.when(text.contains("E"), F.concat(part(1), F.when(power < 0, small).otherwise(large))).otherwise(text)


def write_csv(df: DataFrame, path: str) -> int:
    """Write the rows under ``path`` and return their number; a table without rows gives no file."""
    if df.isEmpty():
        return 0
    texts = [plain_number(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name) for f in df.schema]
    # Spark starts every file with the header, so the mark in front of the first name is the file's first character.
    marked = df.select(*texts).withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
    written = Observation()
    marked.observe(written, F.count("*").alias("rows")).write.mode("overwrite").options(**OPTIONS, emptyValue="").csv(path)
    return written.get["rows"]


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of files written by :func:`write_csv`, empty fields as NULL; none if nothing was written.

    Fields may hold line breaks.
    """
    fs, folder = file_system(spark, path)
    if not fs.exists(folder):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).options(**OPTIONS, multiLine=True).csv(path)
    return rows.select(*(F.nullif(f.name, F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name for f in schema))
