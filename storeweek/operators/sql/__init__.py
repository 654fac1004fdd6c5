"""Reference SQL of the queries, for checking the DataFrame jobs.

Each ``NAME.sql`` states what one query returns, in plain SQL (DuckDB
dialect) over the feed tables registered as views under their names
(``sales_feed``, ``feature_feed``, ``store_master``, ``landed_objects``).
The clean tables are shared common table expressions, so a statement is the
cleaning steps followed by the query body. The SQL is an independent
statement of the semantics used by the tests; the jobs never run it.
"""

from __future__ import annotations

from importlib import resources

# Shared expressions that are not queries of their own.
HELPERS = ("typed_sales_lines", "typed_feature_lines", "latest_sales_lines")
CLEAN_TABLES = ("clean_sales", "clean_features", "clean_stores", *HELPERS)


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name[:-4] not in HELPERS
    )


def statement(name: str) -> str:
    """The full statement of query ``name``: clean-table CTEs, then its body."""
    body = _read(name).strip()
    if name in CLEAN_TABLES:
        return body
    ctes = [f"{c} AS (\n{_read(c).strip()}\n)" for c in CLEAN_TABLES]
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip()
    if body[:15].upper() == "WITH RECURSIVE ":
        return "WITH RECURSIVE " + ",\n".join(ctes) + ",\n" + body[15:]
    if body[:5].upper() == "WITH ":
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body
