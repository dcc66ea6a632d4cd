"""Time-series reports over deduplicated readings.

Every report groups by station and a time bucket.  The buckets (hour, day)
split even a station reporting each minute into many groups, so no group is
hot.  Windowed reports (rolling means, gaps, peaks) run after the hourly or
daily aggregation, so a window partition holds at most one row per hour of the
span, not one per raw row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airgrid.operators.measurements import COMBINED_MEASUREMENTS_SQL, ROAD_TRAFFIC
from airgrid.operators.readings import readings_sql

AIR_READINGS_SQL = readings_sql(COMBINED_MEASUREMENTS_SQL, "Type = 'AIR QUALITY'")
ALL_READINGS_SQL = readings_sql(COMBINED_MEASUREMENTS_SQL)
VEHICLE_READINGS_SQL = readings_sql(
    COMBINED_MEASUREMENTS_SQL, "Type = 'ROAD TRAFFIC' AND PARAMETRO = 'Total Vehicles'"
)


# Exceedance decisions compare an exact decimal sum with level x count, so a
# mean lying exactly on the level never counts as above it because of
# floating-point summation order.  Where a value has more decimals or digits
# than the decimal holds, the sum is null and the mean itself is compared.
EXACT = "decimal(38,9)"


def exact_sum(col: str = "VALOR"):
    exact = F.col(col).try_cast(EXACT)
    held = F.bool_and(F.coalesce(exact.cast("double") == F.col(col), F.col(col).isNull()))
    return F.when(held, F.try_sum(exact))


def mean_above(sum_col: str, count_col: str, mean_col: str, level):
    level = F.col(level) if isinstance(level, str) else F.lit(level)
    exact = F.col(sum_col) > F.col(count_col) * level.cast(EXACT)
    return F.coalesce(exact, F.col(mean_col) > level)


def hourly_means(readings: DataFrame) -> DataFrame:
    """Per station, parameter and hour: count, mean, min and max of the readings."""
    return readings.groupBy("LOCAL", "PARAMETRO", "hour_start").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("VALOR").alias("mean_value"),
        F.min("VALOR").alias("min_value"),
        F.max("VALOR").alias("max_value"),
    )


HOURLY_AIR_MEANS_SQL = f"""
SELECT LOCAL, PARAMETRO, hour_start, count(*) AS readings, avg(VALOR) AS mean_value,
       min(VALOR) AS min_value, max(VALOR) AS max_value
FROM ({AIR_READINGS_SQL}) r GROUP BY LOCAL, PARAMETRO, hour_start
"""

AIR_PIVOT_PARAMETERS = [("pm25_mean", "PM2.5"), ("pm10_mean", "PM10"), ("no2_mean", "NO2"), ("o3_mean", "O3")]


def daily_pivot(readings: DataFrame) -> DataFrame:
    """One row per station and day with each parameter's daily mean side by side.

    Conditional aggregation with a fixed column list: no extra pass to find the
    pivot values and one shuffle.
    """
    return readings.groupBy("LOCAL", "reading_date").agg(
        *[F.avg(F.when(F.col("PARAMETRO") == p, F.col("VALOR"))).alias(name) for name, p in AIR_PIVOT_PARAMETERS]
    )


DAILY_AIR_PIVOT_SQL = f"""
SELECT LOCAL, reading_date,
  {", ".join(f"avg(CASE WHEN PARAMETRO = '{p}' THEN VALOR END) AS {n}" for n, p in AIR_PIVOT_PARAMETERS)}
FROM ({AIR_READINGS_SQL}) r GROUP BY LOCAL, reading_date
"""


def daily_exceedances(readings: DataFrame, parameter: str = "PM2.5", threshold: float = 15.0) -> DataFrame:
    """Station days whose mean of ``parameter`` is strictly above ``threshold``."""
    daily = (
        readings.where(F.col("PARAMETRO") == parameter)
        .groupBy("LOCAL", "reading_date")
        .agg(F.avg("VALOR").alias("daily_mean"), F.count(F.lit(1)).alias("readings"), exact_sum().alias("_sum"))
    )
    return daily.where(mean_above("_sum", "readings", "daily_mean", threshold)).drop("_sum")


PM25_DAILY_EXCEEDANCES_SQL = f"""
SELECT LOCAL, reading_date, avg(VALOR) AS daily_mean, count(*) AS readings
FROM ({AIR_READINGS_SQL}) r WHERE PARAMETRO = 'PM2.5'
GROUP BY LOCAL, reading_date HAVING sum(CAST(VALOR AS DECIMAL(38,9))) > count(*) * CAST(15.0 AS DECIMAL(38,9))
"""


def hourly_exceedance_counts(readings: DataFrame, parameter: str = "NO2", threshold: float = 200.0) -> DataFrame:
    """Per station and month: hours with a mean of ``parameter``, and those above ``threshold``."""
    hourly = readings.where(F.col("PARAMETRO") == parameter).groupBy("LOCAL", "PARAMETRO", "hour_start").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("VALOR").alias("_mean"), exact_sum().alias("_sum")
    )
    return (
        hourly.groupBy(
            "LOCAL",
            F.year("hour_start").cast("int").alias("year"),
            F.month("hour_start").cast("int").alias("month"),
        )
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.count(F.when(mean_above("_sum", "readings", "_mean", threshold), 1)).alias("exceed_hours"),
        )
    )


NO2_HOURLY_EXCEEDANCES_SQL = f"""
SELECT LOCAL, CAST(year(hour_start) AS INTEGER) AS year, CAST(month(hour_start) AS INTEGER) AS month,
       count(*) AS hours, count(*) FILTER (WHERE s > n * CAST(200.0 AS DECIMAL(38,9))) AS exceed_hours
FROM (SELECT LOCAL, hour_start, sum(CAST(VALOR AS DECIMAL(38,9))) AS s, count(*) AS n
      FROM ({AIR_READINGS_SQL}) r WHERE PARAMETRO = 'NO2' GROUP BY LOCAL, hour_start) h
GROUP BY LOCAL, year(hour_start), month(hour_start)
"""


def rolling_hourly_mean(readings: DataFrame, parameter: str = "PM10", hours: int = 24) -> DataFrame:
    """Per station and hour: plain mean of the hourly means in the trailing ``hours`` hours."""
    hourly = hourly_means(readings.where(F.col("PARAMETRO") == parameter))
    # Seconds since 1970 of the wall time itself, independent of the session time zone.
    secs = F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', hour_start)")
    w = Window.partitionBy("LOCAL").orderBy(secs).rangeBetween(-(hours - 1) * 3600, 0)
    return hourly.select(
        "LOCAL",
        "hour_start",
        F.avg("mean_value").over(w).alias("rolling_mean"),
        F.count(F.lit(1)).over(w).cast("int").alias("hours_used"),
    )


PM10_ROLLING_24H_MEAN_SQL = f"""
SELECT LOCAL, hour_start,
  avg(mean_value) OVER w AS rolling_mean, CAST(count(*) OVER w AS INTEGER) AS hours_used
FROM ({HOURLY_AIR_MEANS_SQL}) h WHERE PARAMETRO = 'PM10'
WINDOW w AS (PARTITION BY LOCAL ORDER BY hour_start
             RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW)
"""


def vehicle_readings(readings_all: DataFrame) -> DataFrame:
    return readings_all.where(
        (F.col("Type") == ROAD_TRAFFIC) & (F.col("PARAMETRO") == "Total Vehicles")
    )


def daily_volume(vehicle_rows: DataFrame) -> DataFrame:
    """Per counter and day: vehicles, distinct hours and the busiest hour's total."""
    per_hour = vehicle_rows.groupBy("LOCAL", "reading_date", "hour_start").agg(
        F.sum("VALOR").alias("hour_vehicles")
    )
    return per_hour.groupBy("LOCAL", "reading_date").agg(
        F.sum("hour_vehicles").alias("vehicles"),
        F.count(F.lit(1)).cast("int").alias("hours"),
        F.max("hour_vehicles").alias("peak_hour_vehicles"),
    )


TRAFFIC_DAILY_VOLUME_SQL = f"""
SELECT LOCAL, reading_date, sum(hv) AS vehicles, CAST(count(*) AS INTEGER) AS hours,
       max(hv) AS peak_hour_vehicles
FROM (SELECT LOCAL, reading_date, hour_start, sum(VALOR) AS hv
      FROM ({VEHICLE_READINGS_SQL}) r GROUP BY LOCAL, reading_date, hour_start) h
GROUP BY LOCAL, reading_date
"""


def peak_hours(vehicle_rows: DataFrame, top: int = 3) -> DataFrame:
    """Per counter, the ``top`` hours of day with the highest mean reading."""
    by_hour = vehicle_rows.groupBy("LOCAL", F.hour("DTM_UTC").cast("int").alias("hour_of_day")).agg(
        F.avg("VALOR").alias("mean_vehicles")
    )
    w = Window.partitionBy("LOCAL").orderBy(F.col("mean_vehicles").desc(), F.col("hour_of_day").asc())
    return (
        by_hour.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("LOCAL", "rank", "hour_of_day", "mean_vehicles")
    )


TRAFFIC_PEAK_HOURS_SQL = f"""
SELECT LOCAL, CAST(rnk AS INTEGER) AS rank, hour_of_day, mean_vehicles FROM (
  SELECT *, row_number() OVER (PARTITION BY LOCAL ORDER BY mean_vehicles DESC, hour_of_day) AS rnk
  FROM (SELECT LOCAL, CAST(hour(DTM_UTC) AS INTEGER) AS hour_of_day, avg(VALOR) AS mean_vehicles
        FROM ({VEHICLE_READINGS_SQL}) r GROUP BY LOCAL, hour(DTM_UTC)) a) b
WHERE rnk <= 3
"""


def weekend_weekday_means(readings_all: DataFrame) -> DataFrame:
    """Per feed and parameter: weekday mean, weekend mean and their ratio."""
    agg = readings_all.groupBy("Type", "PARAMETRO").agg(
        F.avg(F.when(~F.col("is_weekend"), F.col("VALOR"))).alias("weekday_mean"),
        F.avg(F.when(F.col("is_weekend"), F.col("VALOR"))).alias("weekend_mean"),
    )
    return agg.withColumn(
        "ratio",
        F.when(F.col("weekday_mean") != 0, F.col("weekend_mean") / F.col("weekday_mean")),
    )


WEEKEND_WEEKDAY_MEANS_SQL = f"""
SELECT Type, PARAMETRO, weekday_mean, weekend_mean,
  CASE WHEN weekday_mean <> 0 THEN weekend_mean / weekday_mean END AS ratio
FROM (SELECT Type, PARAMETRO, avg(VALOR) FILTER (WHERE NOT is_weekend) AS weekday_mean,
             avg(VALOR) FILTER (WHERE is_weekend) AS weekend_mean
      FROM ({ALL_READINGS_SQL}) r GROUP BY Type, PARAMETRO) a
"""


def gap_intervals(readings_all: DataFrame) -> DataFrame:
    """Maximal runs of missing hours inside each (Type, LOCAL, PARAMETRO) series."""
    hours = readings_all.select("Type", "LOCAL", "PARAMETRO", "hour_start").distinct()
    w = Window.partitionBy("Type", "LOCAL", "PARAMETRO").orderBy("hour_start")
    prev = F.lag("hour_start").over(w)
    stepped = hours.select(
        "Type", "LOCAL", "PARAMETRO", "hour_start", prev.alias("prev_hour")
    )
    diff_h = F.expr("timestampdiff(HOUR, prev_hour, hour_start)")
    return stepped.where(diff_h > 1).select(
        "Type", "LOCAL", "PARAMETRO",
        (F.col("prev_hour") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        (F.col("hour_start") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
        (diff_h - 1).cast("long").alias("gap_hours"),
    )


SENSOR_GAP_INTERVALS_SQL = f"""
SELECT Type, LOCAL, PARAMETRO, prev_hour + INTERVAL 1 HOUR AS gap_start,
       hour_start - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', prev_hour, hour_start) - 1 AS BIGINT) AS gap_hours
FROM (SELECT *, lag(hour_start) OVER (PARTITION BY Type, LOCAL, PARAMETRO ORDER BY hour_start) AS prev_hour
      FROM (SELECT DISTINCT Type, LOCAL, PARAMETRO, hour_start FROM ({ALL_READINGS_SQL}) r) d) s
WHERE date_diff('hour', prev_hour, hour_start) > 1
"""


def approx_active_sensors(readings_all: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per feed and day, an estimate of the distinct reporting sensors (HyperLogLog++).

    A fixed-size sketch per group, merged map-side: the cost does not grow with
    the number of distinct sensors.  ``relative_sd`` 1% keeps estimates well
    inside a 5% error bound.
    """
    return readings_all.groupBy("Type", "reading_date").agg(
        F.approx_count_distinct("LOCAL", rsd=relative_sd).alias("active_sensors")
    )


def approx_percentiles(readings_all: DataFrame, quantiles=(0.5, 0.95, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per feed, parameter and month, approximate quantiles of the readings.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    1/accuracy) and returns actual readings, never interpolated values.
    """
    q = F.percentile_approx("VALOR", list(quantiles), accuracy)
    agg = readings_all.groupBy(
        "Type", "PARAMETRO", F.col("YEAR").alias("year"), F.col("MONTH").alias("month")
    ).agg(q.alias("_q"))
    return agg.select("Type", "PARAMETRO", "year", "month",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


# WHO 2021 air quality guideline levels for 24-hour means, in µg/m³.
WHO_24H_GUIDELINES = [("PM2.5", 15.0), ("PM10", 45.0), ("NO2", 25.0)]


def guideline_exceedance_days(readings: DataFrame, guidelines=WHO_24H_GUIDELINES) -> DataFrame:
    """Per station, parameter and month: days with a daily mean, and days above the guideline level."""
    levels = [(p, v) for p, v in guidelines]
    level = None
    for p, v in levels:
        level = F.when(F.col("PARAMETRO") == p, F.lit(v)) if level is None else level.when(F.col("PARAMETRO") == p, F.lit(v))
    daily = (
        readings.where(F.col("PARAMETRO").isin([p for p, _ in levels]))
        .groupBy("LOCAL", "PARAMETRO", "reading_date")
        .agg(F.avg("VALOR").alias("daily_mean"), exact_sum().alias("_sum"), F.count(F.lit(1)).alias("_n"))
        .withColumn("guideline", level)
    )
    return daily.groupBy(
        "LOCAL", "PARAMETRO",
        F.year("reading_date").cast("int").alias("year"), F.month("reading_date").cast("int").alias("month"),
    ).agg(
        F.first("guideline").alias("guideline"),
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(mean_above("_sum", "_n", "daily_mean", "guideline"), 1)).alias("exceed_days"),
        F.max("daily_mean").alias("worst_daily_mean"),
    )


GUIDELINE_EXCEEDANCE_DAYS_SQL = f"""
SELECT LOCAL, PARAMETRO, CAST(year(reading_date) AS INTEGER) AS year, CAST(month(reading_date) AS INTEGER) AS month,
  any_value(guideline) AS guideline, count(*) AS days,
  count(*) FILTER (WHERE s > n * CAST(guideline AS DECIMAL(38,9))) AS exceed_days,
  max(daily_mean) AS worst_daily_mean
FROM (SELECT LOCAL, PARAMETRO, reading_date, avg(VALOR) AS daily_mean,
             sum(CAST(VALOR AS DECIMAL(38,9))) AS s, count(*) AS n,
             CASE PARAMETRO {" ".join(f"WHEN '{p}' THEN {v}" for p, v in WHO_24H_GUIDELINES)} END AS guideline
      FROM ({AIR_READINGS_SQL}) r WHERE PARAMETRO IN ({", ".join(f"'{p}'" for p, _ in WHO_24H_GUIDELINES)})
      GROUP BY LOCAL, PARAMETRO, reading_date) d
GROUP BY LOCAL, PARAMETRO, year(reading_date), month(reading_date)
"""
