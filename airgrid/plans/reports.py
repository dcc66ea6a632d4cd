"""Report jobs over the deduplicated readings and the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airgrid.operators import air_index, sensors
from airgrid.operators import quality as q
from airgrid.operators import reports as r
from airgrid.operators.measurements import AIR_QUALITY
from airgrid.operators.readings import readings
from airgrid.operators.warehouse import BATCH_SPLIT_BYTES
from airgrid.plans.measurements import measurements_frame, raw_feeds
from airgrid.session import materialise, new_run_dir, small_tasks


def air_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated air-quality readings with a value, with hour_start and reading_date."""
    return readings(measurements_frame(spark, data_dir), AIR_QUALITY)


def all_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated readings of both feeds with a value, with hour_start and reading_date."""
    return readings(measurements_frame(spark, data_dir))


def hourly_air_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean, min and max of each air parameter at each station."""
    return r.hourly_means(air_readings(spark, data_dir))


def daily_air_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station days with the daily mean of PM2.5, PM10, NO2 and O3 side by side."""
    return r.daily_pivot(air_readings(spark, data_dir))


def pm25_daily_exceedances(spark: SparkSession, data_dir: str, threshold: float = 15.0) -> DataFrame:
    """Station days whose mean PM2.5 is above the threshold."""
    return r.daily_exceedances(air_readings(spark, data_dir), "PM2.5", threshold)


def no2_hourly_exceedances(spark: SparkSession, data_dir: str, threshold: float = 200.0) -> DataFrame:
    """Hours per station and month with a NO2 mean, and those above the threshold."""
    return r.hourly_exceedance_counts(air_readings(spark, data_dir), "NO2", threshold)


def pm10_rolling_24h_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 24-hour mean of the hourly PM10 means at each station."""
    return r.rolling_hourly_mean(air_readings(spark, data_dir), "PM10", 24)


def vehicle_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated 'Total Vehicles' readings of the traffic feed."""
    from airgrid.operators.measurements import ROAD_TRAFFIC
    from pyspark.sql import functions as F

    m = measurements_frame(spark, data_dir).where(F.col("PARAMETRO") == "Total Vehicles")
    return readings(m, ROAD_TRAFFIC)


def traffic_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily vehicles, hours reported and busiest hour per traffic counter."""
    return r.daily_volume(vehicle_readings(spark, data_dir))


def traffic_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest hours of the day at each counter."""
    return r.peak_hours(vehicle_readings(spark, data_dir), 3)


def weekend_weekday_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend against weekday mean of each parameter."""
    return r.weekend_weekday_means(all_readings(spark, data_dir))


def sensor_gap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing hours in each sensor's hourly series.

    The gaps are written by tasks that can sort their readings in memory, and read back.
    """
    with small_tasks(measurements_frame(spark, data_dir), BATCH_SPLIT_BYTES):
        return materialise(r.gap_intervals(all_readings(spark, data_dir)), "sensor-gaps")


def traffic_direction_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily split of traffic between the two directions at each counter."""
    return q.direction_split(raw_feeds(spark, data_dir)[1])


def reading_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with a data problem, one row per problem."""
    return q.validation_problems(*raw_feeds(spark, data_dir))


def duplicate_reading_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement keys that arrive more than once with different values."""
    return q.duplicate_conflicts(measurements_frame(spark, data_dir))


def late_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late rows land, per feed and reading day."""
    return q.late_rows(*raw_feeds(spark, data_dir))


def unit_spelling_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw unit spelling per feed and what it becomes after stripping."""
    return q.unit_spellings(*raw_feeds(spark, data_dir))


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative readings and traffic counter overflows."""
    return q.implausible(measurements_frame(spark, data_dir))


def traffic_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic rows whose direction total is not the sum of its classes."""
    return q.total_mismatch(raw_feeds(spark, data_dir)[1])


def sensor_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every position of the sensors that moved."""
    return q.position_history(measurements_frame(spark, data_dir))


def sensor_registry(spark: SparkSession, data_dir: str, spellings_dir: str | None = None) -> DataFrame:
    """One row per sensor with its current position; every spelling's registry name goes to ``spellings_dir``."""
    path = spellings_dir or new_run_dir(spark, "sensor-spellings")
    sensors.named_spellings(measurements_frame(spark, data_dir)).write.mode("overwrite").parquet(path)
    return sensors.sensor_registry(spark.read.parquet(path))


def hourly_air_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each air station's index level from its worst pollutant, hour by hour."""
    return air_index.hourly_index(air_readings(spark, data_dir))


def sensor_exposure_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air stations by hours above the guideline level, per parameter and month."""
    with small_tasks(raw_feeds(spark, data_dir)[0], BATCH_SPLIT_BYTES):
        return air_index.exposure_ranking(air_readings(spark, data_dir))


def sensor_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last reading, rows, positions and parameters per sensor."""
    return q.activity_span(measurements_frame(spark, data_dir))


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of hours each sensor reported each parameter, per day."""
    return q.completeness(measurements_frame(spark, data_dir))


def approx_daily_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sensors reporting each day, per feed."""
    return r.approx_active_sensors(all_readings(spark, data_dir))


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile per parameter and month."""
    return r.approx_percentiles(all_readings(spark, data_dir))


def guideline_exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days per station, parameter and month whose mean exceeds the WHO 24-hour guideline."""
    return r.guideline_exceedance_days(air_readings(spark, data_dir))
