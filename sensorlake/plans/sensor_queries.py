"""Stored-table queries over the sensor feed (``sensor_records``).

Each function takes a Spark session and the folder that holds the tables,
reads ``sensor_records.parquet`` and returns the query's DataFrame. The
logic lives in :mod:`sensorlake.operators`; these wrappers only bind it to
stored input, so the same operators also run on a live stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import contacts, devices, health, models, readings, runs, schema
from sensorlake.operators.messages import rejected_records
from sensorlake.operators.sql import DEFAULT_SQL, message_table, sql_over
from sensorlake.sources.tables import read_table

TABLE = "sensor_records"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def project_reading(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.readings.project_reading`."""
    return readings.project_reading(_records(spark, folder))

def flatten_readings(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.readings.flatten_readings`."""
    return readings.flatten_readings(_records(spark, folder))

def search_value(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.readings.search_value`."""
    return readings.search_value(_records(spark, folder))

def above_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.readings.above_threshold`."""
    return readings.above_threshold(_records(spark, folder))

def out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.readings.out_of_range`."""
    return readings.out_of_range(_records(spark, folder))

def patient_triage(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.readings.patient_triage`."""
    return readings.patient_triage(_records(spark, folder))

def climate_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.readings.climate_ranking`."""
    return readings.climate_ranking(_records(spark, folder))

def sort_readings(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.readings.sort_readings`."""
    return readings.sort_readings(_records(spark, folder))

def top_readings(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.readings.top_readings`."""
    return readings.top_readings(_records(spark, folder))

def batch_peak(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.readings.batch_peak`."""
    return readings.batch_peak(_records(spark, folder))

def reading_count(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.readings.reading_count`."""
    return readings.reading_count(_records(spark, folder))

def describe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.readings.describe_readings`."""
    return readings.describe_readings(_records(spark, folder))

def approx_reading_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.readings.approx_reading_quantiles`."""
    return readings.approx_reading_quantiles(_records(spark, folder))

def reading_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.readings.reading_outliers`."""
    return readings.reading_outliers(_records(spark, folder))

def vitals_summary(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.readings.vitals_summary`."""
    return readings.vitals_summary(_records(spark, folder))

def correlate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.readings.correlate_readings`."""
    return readings.correlate_readings(_records(spark, folder))

def device_vital_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.readings.device_vital_correlations`."""
    return readings.device_vital_correlations(_records(spark, folder))

def vehicle_fuel_report(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.readings.vehicle_fuel_report`."""
    return readings.vehicle_fuel_report(_records(spark, folder))

def low_fuel_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.readings.low_fuel_vehicles`."""
    return readings.low_fuel_vehicles(_records(spark, folder))

def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.readings.encode_messages`."""
    return readings.encode_messages(_records(spark, folder))

def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.readings.decode_messages`."""
    return readings.decode_messages(_records(spark, folder))

def health_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.health.health_alerts`."""
    return health.health_alerts(_records(spark, folder))

def unhealthy_devices(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.health.unhealthy_devices`."""
    return health.unhealthy_devices(_records(spark, folder))

def health_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.health.health_transitions`."""
    return health.health_transitions(_records(spark, folder))

def top_devices(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.devices.top_devices`."""
    return devices.top_devices(_records(spark, folder))

def device_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.devices.device_activity_summary`."""
    return devices.device_activity_summary(_records(spark, folder))

def approx_distinct_devices(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.devices.approx_distinct_devices`."""
    return devices.approx_distinct_devices(_records(spark, folder))

def device_silence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.devices.device_silence_gaps`."""
    return devices.device_silence_gaps(_records(spark, folder))

def latest_reading_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.devices.latest_reading_per_device`."""
    return devices.latest_reading_per_device(_records(spark, folder))

def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.devices.late_arrivals`."""
    return devices.late_arrivals(_records(spark, folder))

def sample_messages(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.devices.sample_messages`."""
    return devices.sample_messages(_records(spark, folder))

def interval_batches(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.devices.interval_batches`."""
    return devices.interval_batches(_records(spark, folder))

def dedupe_messages(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.devices.dedupe_messages`."""
    return devices.dedupe_messages(_records(spark, folder))

def record_text(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.devices.record_text`."""
    return devices.record_text(_records(spark, folder))

def ingest_sensor_messages(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.devices.ingest_rows`."""
    return devices.ingest_rows(_records(spark, folder))

def schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.schema.schema_report`."""
    return schema.schema_report(_records(spark, folder))

def parse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.readings.parse_event_times`."""
    return readings.parse_event_times(_records(spark, folder))


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.messages.rejected_records`."""
    return rejected_records(_records(spark, folder))


def json_scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.schema.json_scan_inferred`."""
    return schema.json_scan_inferred(spark, _records(spark, folder))


def hourly_reading_stats(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.readings.hourly_reading_stats`."""
    return readings.hourly_reading_stats(_records(spark, folder))


def running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.readings.running_totals`."""
    return readings.running_totals(_records(spark, folder))


def running_max(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.readings.running_max`."""
    return readings.running_max(_records(spark, folder))


def patient_alerts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.readings.patient_alerts_hourly`."""
    return readings.patient_alerts_hourly(_records(spark, folder))


def sql_over_messages(spark: SparkSession, folder: str, sql: str = DEFAULT_SQL) -> DataFrame:
    """Decoded messages registered as a view, queried with ``sql``, view dropped afterwards."""
    return sql_over(message_table(_records(spark, folder)), sql)


def patient_location_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.models.patient_location_clusters`."""
    return models.patient_location_clusters(_records(spark, folder))


def health_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.models.health_risk_model`."""
    return models.health_risk_model(_records(spark, folder))


def device_state_changes(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.runs.device_state_changes`."""
    return runs.device_state_changes(_records(spark, folder))


def device_failure_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.runs.failure_episodes`; reads ``status_records``."""
    return runs.failure_episodes(read_table(spark, folder, "status_records"))


def vital_sign_trends(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.readings.vital_sign_trends`."""
    return readings.vital_sign_trends(_records(spark, folder))


def patient_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.contacts.patient_contacts`."""
    return contacts.patient_contacts(_records(spark, folder))
