"""Reference SQL for the queries whose output is fixed row for row.

Each ``sql/<query>.sql`` states in plain DuckDB SQL what the Spark query of
the same name returns, written the direct way (cross-joined spines, range
joins, windows). The Spark versions compute the same rows with interval
explode and equi-joins; tests run both and compare. The source tables are
expected as views under their own names; ``$as_of`` is the run date, and
``$<query>`` stands for the SQL of another query, in brackets.
"""

from __future__ import annotations

import datetime as _dt
import os
from string import Template

from revshift.functions.dates import today_utc

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def reference_sql(name: str, as_of=None) -> str:
    if as_of is None:
        as_of = today_utc()
    elif isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        text = Template(fh.read())
    others = {other: f"({reference_sql(other, as_of)})" for other in text.get_identifiers() if other != "as_of"}
    return text.substitute(others, as_of=as_of.isoformat())
