"""CSV folder trees bound by header, the CSV export round trip, the serving table."""

import os
import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from airgrid.operators.measurements import COMBINED_MEASUREMENTS_SQL
from airgrid.plans import measurements as PM
from oracle import bag


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def made_up_csv(draw, columns):
    """Made-up records with quotes, commas and line breaks in fields, and stray quotes inside plain ones."""
    cells = ["", "a", "b,c", 'say ""x""', "two\nlines", "\n", "\r\n,", 'mid"quote', " pad ", "ü" * 30, "x,\n\n,y"]
    rows, lines = [], [",".join(columns)]
    for _ in range(120):
        row = [draw.choice(cells) for _ in columns]
        rows.append([c.replace('""', '"') or None for c in row])
        lines.append(",".join(c if c == 'mid"quote' or not re.search('[",\n]', c) else f'"{c}"' for c in row))
    return rows, draw.choice(["\n", "\r\n"]).join(lines) + draw.choice(["", "\n"])


def test_serving_table_append_and_overwrite(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "serving")
    once = PM.serving_table_load(spark, small_dir, path)
    n = once.count()
    assert once.columns == ["dtm_utc", "name", "latitude", "longitude", "parameter_name", "unit", "value",
                            "sensor_type", "datetime", "hour", "day", "month", "year", "is_weekend"]
    nulls = once.where(F.col("dtm_utc").isNull())
    assert nulls.where(F.col("is_weekend") | F.col("hour").isNotNull()).count() == 0
    assert PM.serving_table_load(spark, small_dir, path).count() == 2 * n
    assert PM.serving_table_load(spark, small_dir, path, mode="overwrite").count() == n
    with pytest.raises(ValueError):
        PM.serving_table_load(spark, small_dir, path, mode="upsert")


def test_rejected_rows_are_written(spark, odd_dir, scratch_dir):
    for job, feed in ((PM.clean_air, "air"), (PM.clean_traffic, "traffic")):
        job(spark, odd_dir, f"{scratch_dir}/{feed}")
    PM.combined_measurements(spark, odd_dir, f"{scratch_dir}/both")
    both = spark.read.parquet(f"{scratch_dir}/both/quarantine")
    apart = spark.read.parquet(f"{scratch_dir}/air/quarantine", f"{scratch_dir}/traffic/quarantine")
    assert apart.count() > 0 and bag(apart.collect()) == bag(both.collect())
