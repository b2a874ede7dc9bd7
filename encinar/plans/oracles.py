"""DuckDB SQL that states the result of queries, used to test them.

Each ``sql/<query>.sql`` file beside this module computes the same rows as
the query of that name, over the tables registered as views under their
names. They are written from the queries' definitions, independently of the
Spark plans.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def oracle_queries() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
