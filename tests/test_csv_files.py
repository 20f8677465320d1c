"""CSV for other tools: byte-order mark, plain numbers, and the same rows in Python's reader."""

from __future__ import annotations

import csv
import io
import tempfile
from datetime import date, datetime
from pathlib import Path

from ledgerlens.sources.csv_files import read_csv, write_csv

TEXTS = ["a,b", 'q"q', '""', "\\", '\\"', "l\nm", "cr\rx", "crlf\r\ny", " pad ", "NA", "null", "", "₹ é 😀", None, "'", "\t", "\\n", '"', "x\\\\"]
NUMBERS = [1.0, 12345678.9, 1e7, 1.5e22, -2.5e-7, 0.1, None, 123456789012.34, 1.2345678901234567e-9, -1e7, 1.7976931348623157e308]


def test_other_readers_get_the_same_rows(spark):
    rows = [(k, t, NUMBERS[k % len(NUMBERS)], datetime(2024, 1, 2, 3, 4, 5, 7 * k), date(2024, 4, 1)) for k, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "id long, text string, number double, at timestamp_ntz, day date").repartition(3)
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/out"
    assert write_csv(df, folder) == len(rows)
    assert sorted(map(tuple, read_csv(spark, folder, df.schema).collect())) == [(k, t or None, *more) for k, t, *more in rows]
    read = []
    for file in Path(folder).glob("*.csv"):
        content = file.read_bytes()
        assert content.startswith(b"\xef\xbb\xbfid,")
        read += list(csv.DictReader(io.StringIO(content.decode("utf-8-sig"), newline="")))
    assert len(read) == len(rows)
    for r in read:
        _, text, number, at, day = rows[int(r["id"])]
        assert (r["text"], r["at"], r["day"]) == (text or "", at.isoformat(timespec="microseconds"), day.isoformat())
        assert r["number"] == "" if number is None else float(r["number"]) == number and "E" not in r["number"]


def test_no_rows_give_no_file(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/out"
    none = spark.createDataFrame([], "id long, text string")
    assert write_csv(none, folder) == 0 and not Path(folder).exists() and read_csv(spark, folder, none.schema).collect() == []
