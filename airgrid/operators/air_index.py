"""How bad the air was: an hourly index per station, and hours above guideline levels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid.operators.reports import HOURLY_AIR_MEANS_SQL, hourly_means
from airgrid.session import materialise

# Upper bounds of the first five levels of the European air quality index, in µg/m³.
INDEX_BOUNDS = {
    "NO2": [40, 90, 120, 230, 340],
    "O3": [50, 100, 130, 240, 380],
    "PM10": [20, 40, 50, 100, 150],
    "PM2.5": [10, 20, 25, 50, 75],
}
# Particles count with the mean of the last 24 hours, gases with that of the hour.
DAILY_PARAMETERS = ["PM10", "PM2.5"]
# WHO guideline levels of 2021 in µg/m³: 24 hours, O3 8 hours.
EXPOSURE_LEVELS = {"PM2.5": 15, "PM10": 45, "NO2": 25, "O3": 100}
# A value this close above a bound, relative to it, lies on it.
TOLERANCE = 1e-9


def exceeds(value: Column, bound: float) -> Column:
    return value > F.lit(bound * (1 + TOLERANCE))


def _by_parameter(choices: dict[str, Column]) -> Column:
    """The column of the row's own parameter; null for any other parameter."""
    return F.coalesce(*[F.when(F.col("PARAMETRO") == name, column) for name, column in choices.items()])


def hourly_index(readings: DataFrame, bounds: dict[str, list[float]] = INDEX_BOUNDS) -> DataFrame:
    """Per station and hour: the worst pollutant, its level from 1 up, and the pollutants measured.

    A value on a bound belongs to the level below it.  Of pollutants with the same
    level the first in code point order is named.
    """
    hourly = hourly_means(readings.where(F.col("PARAMETRO").isin(*bounds)))
    hours = F.expr("timestampdiff(HOUR, TIMESTAMP_NTZ'1970-01-01 00:00:00', hour_start)")
    last_day = Window.partitionBy("LOCAL", "PARAMETRO").orderBy(hours).rangeBetween(-23, 0)
    value = F.when(F.col("PARAMETRO").isin(*DAILY_PARAMETERS), F.avg("mean_value").over(last_day)).otherwise(F.col("mean_value"))
    level = _by_parameter({
        name: sum((exceeds(F.col("value"), b).cast("int") for b in steps), F.lit(1)) for name, steps in bounds.items()
    })
    levels = hourly.select("LOCAL", "PARAMETRO", "hour_start", value.alias("value")).withColumn("level", level)
    worst = levels.groupBy("LOCAL", "hour_start").agg(
        F.min(F.struct((-F.col("level")).alias("level"), "PARAMETRO")).alias("worst"), F.count("*").cast("int").alias("pollutants")
    )
    return worst.select(
        "LOCAL", "hour_start", (-F.col("worst.level")).cast("int").alias("index_level"),
        F.col("worst.PARAMETRO").alias("worst_parameter"), "pollutants",
    )


def exposure_ranking(readings: DataFrame, levels: dict[str, float] = EXPOSURE_LEVELS) -> DataFrame:
    """Stations of each parameter and month by the hours whose mean lies above its level.

    A rank depends only on how many stations have more such hours.  Those are
    counted per number of hours, of which a month has few, so no task ranks all
    stations.  The hours per station are read twice, so they are written once.
    """
    hourly = hourly_means(readings.where(F.col("PARAMETRO").isin(*levels)))
    above = _by_parameter({name: exceeds(F.col("mean_value"), level) for name, level in levels.items()})
    group = ["PARAMETRO", "year", "month"]
    stations = materialise(hourly.groupBy(
        "PARAMETRO", F.year("hour_start").cast("int").alias("year"), F.month("hour_start").cast("int").alias("month"), "LOCAL"
    ).agg(F.count("*").alias("hours"), F.count_if(above).alias("hours_above")), "station-exposure")
    more = Window.partitionBy(*group).orderBy(F.desc("hours_above")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = stations.groupBy(*group, "hours_above").agg(F.count("*").alias("stations"))
    ranks = ranks.withColumn("rank", (F.coalesce(F.sum("stations").over(more), F.lit(0)) + 1).cast("int")).drop("stations")
    return stations.join(ranks, [*group, "hours_above"]).select(*group, "LOCAL", "hours", "hours_above", "rank")


def _sql_level(bounds: dict[str, list[float]]) -> str:
    cases = " ".join(
        f"WHEN '{name}' THEN 1 + " + " + ".join(f"CAST(value > {b} * (1 + 1e-9) AS INTEGER)" for b in steps)
        for name, steps in bounds.items()
    )
    return f"CASE PARAMETRO {cases} END"


HOURLY_AIR_QUALITY_INDEX_SQL = f"""
SELECT LOCAL, hour_start, CAST(max(level) AS INTEGER) AS index_level,
  arg_min(PARAMETRO, (-level, PARAMETRO)) AS worst_parameter, CAST(count(*) AS INTEGER) AS pollutants
FROM (SELECT *, {_sql_level(INDEX_BOUNDS)} AS level FROM (
  SELECT LOCAL, PARAMETRO, hour_start, CASE WHEN PARAMETRO LIKE 'PM%' THEN avg(mean_value) OVER (
    PARTITION BY LOCAL, PARAMETRO ORDER BY hour_start RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW)
    ELSE mean_value END AS value
  FROM ({HOURLY_AIR_MEANS_SQL}) h WHERE PARAMETRO IN ('NO2', 'O3', 'PM10', 'PM2.5')) v) l
GROUP BY LOCAL, hour_start"""

SENSOR_EXPOSURE_RANKING_SQL = f"""
SELECT *, CAST(rank() OVER (PARTITION BY PARAMETRO, year, month ORDER BY hours_above DESC) AS INTEGER) AS rank FROM (
  SELECT PARAMETRO, CAST(year(hour_start) AS INTEGER) AS year, CAST(month(hour_start) AS INTEGER) AS month, LOCAL,
    count(*) AS hours, count(*) FILTER (WHERE mean_value > (1 + 1e-9) * CASE PARAMETRO
      {" ".join(f"WHEN '{name}' THEN {level}" for name, level in EXPOSURE_LEVELS.items())} END) AS hours_above
  FROM ({HOURLY_AIR_MEANS_SQL}) h WHERE PARAMETRO IN ({", ".join(f"'{name}'" for name in EXPOSURE_LEVELS)})
  GROUP BY PARAMETRO, year(hour_start), month(hour_start), LOCAL) s"""
