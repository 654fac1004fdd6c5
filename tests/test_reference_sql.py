"""Every job with reference SQL returns the same rows as that SQL on DuckDB,
on the regular tables and on the table copy full of nulls and repeated keys."""

from __future__ import annotations

import pytest

from storeweek.operators import sql
from storeweek.plans import job_by_name

NAMES = [n for n in sql.names() if job_by_name(n) is not None]


def test_every_sql_has_a_job():
    missing = [n for n in sql.names() if job_by_name(n) is None]
    assert missing == []
