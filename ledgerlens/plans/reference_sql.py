"""Reference SQL for queries whose result plain SQL can state, kept beside the query code.

Each ``<query name>.sql`` file in this package is DuckDB SQL over the input tables registered as
views under their own names; the tests run it and compare its rows with the Spark query's.
"""

from __future__ import annotations

from importlib import resources


def _raw(name: str) -> str:
    return resources.files("ledgerlens.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The reference SQL text for a query.

    A file may use another query's result as a relation by writing ``{{other_name}}``; it is
    replaced by that query's SQL in parentheses.
    """
    text = _raw(name)
    for other in available():
        token = "{{" + other + "}}"
        if token in text:
            text = text.replace(token, "(" + reference_sql(other) + ")")
    return text


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files("ledgerlens.plans").iterdir() if p.name.endswith(".sql"))
