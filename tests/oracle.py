"""Run SQL with DuckDB over the Parquet tables of a folder and compare with Spark rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["flow_log", "flow_log_clean", "t_user", "t_movie", "t_rating", "corpus_files", "cell_mutations", "cell_families"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return tuple(v) if isinstance(v, list) else v


def same_bag(spark_rows, duck: tuple[list[str], list[tuple]]) -> bool:
    cols, rows = duck
    a = Counter(tuple(_norm(r[c]) for c in cols) for r in spark_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in rows)
    return a == b
