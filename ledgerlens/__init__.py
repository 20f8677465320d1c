"""ledgerlens: Spark jobs for monthly payment statistics.

The package turns landed workbook rows, stored news pages and PDF-extractor output into typed
monthly series, loads them into a star schema on an April-March fiscal calendar, and computes
growth, market share, rankings, trends and anomaly flags. Every job is a plain DataFrame plan,
so the same code serves one reporting entity or many thousands.

Layout:

- ``functions``: column expressions (number and month parsing, fiscal calendar, roundings).
- ``sources``: table loading with declared schemas, file-family selection, sinks.
- ``operators``: reusable DataFrame operators (keep-first dedup, positional growth, shares,
  isolation forest, HTML card extraction, document-table records).
- ``plans``: the named jobs, each a function of ``(spark, tables_dir)``.
- ``streaming``: incremental and streaming versions of the jobs.
"""

__version__ = "0.1.0"
