"""Column functions checked against Python on generated and odd inputs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from airgrid.functions.geo import haversine_km
from airgrid.functions.text import UNICODE_WHITESPACE, strip_unicode_whitespace
from airgrid.functions.time import iso_time_is_invalid, parse_iso_timestamp, weekend_flag
from airgrid.functions.values import parse_reading_value, reading_value_is_invalid


def render(value: dt.datetime, offset_min: int, shape: int) -> str:
    sign = "+" if offset_min >= 0 else "-"
    hh, mm = divmod(abs(offset_min), 60)
    base = value.strftime("%Y-%m-%d")
    clock = value.strftime("%H:%M:%S")
    return [
        f"{base} {clock}",
        f"{base}T{clock}Z",
        f"{base}T{clock}{sign}{hh:02d}:{mm:02d}",
        f"{base} {clock}.{value.microsecond:06d}",
        f"{base}T{value.strftime('%H:%M')}{sign}{hh:02d}{mm:02d}",
        f"{base}",
    ][shape]


def expected(value: dt.datetime, offset_min: int, shape: int) -> dt.datetime:
    if shape in (0, 1):
        return value.replace(microsecond=0)
    if shape == 3:
        return value
    if shape == 5:
        return value.replace(hour=0, minute=0, second=0, microsecond=0)
    local = value.replace(microsecond=0) if shape == 2 else value.replace(second=0, microsecond=0)
    return local - dt.timedelta(minutes=offset_min)


def test_iso_parsing_round_trip(spark):
    rnd = random.Random(11)
    cases = []
    for _ in range(600):
        value = dt.datetime(2000, 1, 1) + dt.timedelta(seconds=rnd.randrange(0, 40 * 365 * 86400),
                                                       microseconds=rnd.randrange(0, 10**6))
        offset = rnd.choice([0, 60, -60, 330, -570, 840, -720])
        shape = rnd.randrange(6)
        cases.append((render(value, offset, shape), expected(value, offset, shape)))
    df = spark.createDataFrame(cases, "text string, want timestamp_ntz")
    bad = df.where(~parse_iso_timestamp("text").eqNullSafe(F.col("want"))).collect()
    assert not bad, bad[:3]


def test_invalid_times_are_flagged(spark):
    texts = ["n/d", "sem data", "2024-02-30 25:00:00", "2024-02-30 10:00:00", "2024-13-01 00:00:00",
             "2024-01-01 24:00:00", "2024-01-01 10:00:00+25:00x", "", " 2024-01-01 00:00:00", "20240101"]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    got = {r.t: r.bad for r in df.select("t", iso_time_is_invalid("t").alias("bad")).collect()}
    assert all(got[t] for t in texts) and got[None] is False


def test_weekend_flag_matches_python(spark):
    days = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i, hours=i % 24) for i in range(30)]
    df = spark.createDataFrame([(d,) for d in days] + [(None,)], "t timestamp_ntz")
    got = [r.w for r in df.select(weekend_flag("t").alias("w")).collect()]
    assert got == [d.weekday() >= 5 for d in days] + [False]


def test_strip_matches_python_strip(spark):
    rnd = random.Random(5)
    alphabet = list(UNICODE_WHITESPACE) + ["µ", "g", "/", "m", "3", "μ", " ", "​"]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(0, 9))) for _ in range(300)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(strip_unicode_whitespace("t").alias("s")).collect()]
    assert got == [t.strip() for t in texts]


def test_reading_values(spark):
    texts = ["41.5", "-3", "1e3", ".5", "12,5", "<LD", "NA", "", "-nan", "#N/A N/A", "1.#QNAN", " 4", "4."]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    got = {r.t: (r.v, r.bad) for r in df.select(
        "t", parse_reading_value("t").alias("v"), reading_value_is_invalid("t").alias("bad")).collect()}
    assert got["41.5"] == (41.5, False) and got["-3"] == (-3.0, False) and got["1e3"] == (1000.0, False)
    assert got[".5"] == (0.5, False) and got["4."] == (4.0, False)
    assert got["12,5"] == (None, True) and got["<LD"] == (None, True) and got[" 4"] == (None, True)
    for token in ["NA", "", "-nan", "#N/A N/A", "1.#QNAN", None]:
        assert got[token] == (None, False)


def test_haversine_clamps_and_keeps_nulls(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 180.0), (38.72, -9.14, 38.728, -9.14), (None, 0.0, 0.0, 0.0)],
                               "a double, b double, c double, d double")
    got = [r.k for r in df.select(haversine_km("a", "b", "c", "d").alias("k")).collect()]
    assert abs(got[0] - 6371.0 * 3.141592653589793) < 1e-6
    assert abs(got[1] - 0.889559) < 1e-6 and got[2] is None
