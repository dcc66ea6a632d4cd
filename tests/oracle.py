"""Helpers that compare a Spark result with DuckDB expected-result SQL as bags of rows."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb

VIEW_TABLES = [
    "air_readings", "traffic_counts", "feed_snapshots", "stream_records",
    "star_location", "star_datetime", "star_parameter", "star_facts",
]


def duck_connection(data_dir: str):
    con = duckdb.connect()
    for t in VIEW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def bag(rows, places=6):
    """Rows as a multiset, floats rounded, so order and float noise do not matter."""
    return collections.Counter(tuple(_norm(v, places) for v in r) for r in rows)


def compare(spark_df, con, sql, places=6):
    """Return (missing_from_spark, extra_in_spark) as Counters; both empty when equal."""
    cols = spark_df.columns
    s = bag([tuple(r) for r in spark_df.collect()], places)
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    assert [c.lower() for c in dcols] == [c.lower() for c in cols], (dcols, cols)
    d = bag(res.fetchall(), places)
    return d - s, s - d
