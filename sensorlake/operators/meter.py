"""Hourly smart-meter CSV: typed scan, validation, unpivot and message feeds.

Every CSV cell arrives as text. Header rows (``DATE`` in the date column)
can recur anywhere in the concatenated exports and are dropped wherever
they occur. Reports and conversions trim cells of white space before any test;
the plain scans take only an exact ``DATE`` for a header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.json import numeric
from sensorlake.functions.text import trim_white_space

HEADER_DATE = "DATE"
CELLS = ["unused", "customer_id", "date", "hour", "humidity", "temperature", "kw"]

# Metric name of each reading column, in the order the feeds are produced.
METRIC_COLUMNS = {"Power": "kw", "Temperature": "temperature", "Humidity": "humidity"}

# Fixed envelope values of the meter messages: the meter id and one format
# URN per metric.
SMART_METER_ID = "SM000543218"
METRIC_FORMATS = {
    "Power": "urn:com:smartmeter:powerusageinkW",
    "Temperature": "urn:com:tempsensor:temperatureinF",
    "Humidity": "urn:com:humsensor:relativehumidityin%",
}

DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"


def is_header(date: Column) -> Column:
    return F.coalesce(date == F.lit(HEADER_DATE), F.lit(False))


def number(cell: Column) -> Column:
    """A trimmed cell as a number; empty text and markers such as 'NA' give null."""
    return numeric(trim_white_space(cell))


def hour_number(cell: Column) -> Column:
    """A trimmed cell holding a whole number, as an integer; else null."""
    t = trim_white_space(cell)
    return F.when(t.rlike(r"^[+-]?\d{1,9}$"), t.cast("int"))


def valid_hour(cell: Column) -> Column:
    h = hour_number(cell)
    return F.when(h.between(1, 24), h)


def meter_date(cell: Column) -> Column:
    """The month/day/year date before the first space; null unless a real date."""
    text = trim_white_space(F.substring_index(trim_white_space(cell), " ", 1))

    def part(i: int) -> Column:
        return F.regexp_extract(text, DATE_PATTERN, i).cast("int")

    iso = F.format_string("%04d-%02d-%02d", part(3), part(1), part(2))
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(iso, "yyyy-MM-dd"))


def event_time_text(date: Column, hour: Column, zone_suffix: str = "") -> Column:
    """'yyyy-MM-ddTHH:00:00.000000' from a date and an hour-ending number.

    Hour 24 is written as 00 on the same date, as the meter exports do.
    """
    h = F.when(hour == 24, F.lit(0)).otherwise(hour)
    return F.when(
        date.isNotNull() & hour.isNotNull(),
        F.concat(
            F.date_format(date, "yyyy-MM-dd"),
            F.lit("T"),
            F.lpad(h.cast("string"), 2, "0"),
            F.lit(":00:00.000000" + zone_suffix),
        ),
    )


def rows_without_headers(rows: DataFrame) -> DataFrame:
    return rows.filter(~is_header(F.col("date")))


def meter_csv_scan(rows: DataFrame) -> DataFrame:
    """Typed meter rows: text ids and date, integer hour, numeric readings."""
    return rows_without_headers(rows).select(
        "unused",
        "customer_id",
        "date",
        hour_number(F.col("hour")).alias("hour"),
        number(F.col("humidity")).alias("humidity"),
        number(F.col("temperature")).alias("temperature"),
        number(F.col("kw")).alias("kw"),
    )


def meter_unpivot(rows: DataFrame) -> DataFrame:
    """Three readings per meter row, one per metric; rows with no number keep a null value."""
    typed = rows_without_headers(rows).select(
        "customer_id",
        "date",
        "hour",
        *[number(F.col(c)).alias(m) for m, c in METRIC_COLUMNS.items()],
    )
    return typed.unpivot(
        ["customer_id", "date", "hour"], list(METRIC_COLUMNS), "metric", "value"
    )


def meter_event_time(rows: DataFrame) -> DataFrame:
    """ISO event-time text for each meter row; null when date or hour is invalid."""
    return rows_without_headers(rows).select(
        "unused",
        "customer_id",
        "date",
        "hour",
        event_time_text(meter_date(F.col("date")), valid_hour(F.col("hour"))).alias("event_time"),
    )


def validated(rows: DataFrame) -> DataFrame:
    """Non-header rows with trimmed cells, parsed fields and a validity flag."""
    trimmed = rows.filter(~is_header(trim_white_space(F.col("date")))).select(
        *CELLS,
        trim_white_space(F.col("customer_id")).alias("_customer"),
        meter_date(F.col("date")).alias("_day"),
        valid_hour(F.col("hour")).alias("_hour"),
        *[number(F.col(c)).alias(f"_{c}") for c in ["kw", "temperature", "humidity"]],
    )
    has_customer = F.coalesce(F.col("_customer") != "", F.lit(False))
    return trimmed.withColumn(
        "_valid", has_customer & F.col("_day").isNotNull() & F.col("_hour").isNotNull()
    )


def meter_feed_messages(
    rows: DataFrame,
    smart_meter_id: str = SMART_METER_ID,
    formats: dict[str, str] | None = None,
) -> DataFrame:
    """Power, Temperature and Humidity messages of the valid meter rows.

    A row is valid with a customer, a real date and an hour 1-24; each
    numeric reading cell gives one message. Identical messages (exactly
    repeated rows) are produced once; differing re-reads of an hour stay
    separate messages.
    """
    formats = formats or METRIC_FORMATS
    valid = validated(rows).filter(F.col("_valid"))
    readings = valid.select(
        F.col("_customer").alias("customer_id"),
        event_time_text(F.col("_day"), F.col("_hour"), "Z").alias("event_time"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(f"_{c}").alias("value"))
                    for m, c in METRIC_COLUMNS.items()
                ]
            )
        ).alias("r"),
    ).select("customer_id", "r.metric", "event_time", "r.value")
    readings = readings.filter(F.col("value").isNotNull()).dropDuplicates(
        ["customer_id", "metric", "event_time", "value"]
    )
    format_of = F.create_map(*[F.lit(x) for kv in formats.items() for x in kv])
    envelope = F.struct(
        F.lit(smart_meter_id).alias("smartmeterID"),
        F.col("customer_id").alias("customerID"),
        F.col("event_time").alias("eventTime"),
        F.struct(
            F.element_at(format_of, F.col("metric")).alias("format"),
            F.create_map(F.col("metric"), F.col("value")).alias("data"),
        ).alias("payload"),
    )
    return readings.withColumn("message", F.to_json(envelope))


def invalid_meter_rows(rows: DataFrame, needs_power: bool = False) -> DataFrame:
    """Non-header rows that fail validation, with their raw cells.

    ``needs_power`` also takes rows without a number for kW, as :func:`meter_row_quality` does.
    """
    valid = F.col("_valid") & F.col("_kw").isNotNull() if needs_power else F.col("_valid")
    return validated(rows).filter(~valid).select(*CELLS)


def meter_row_quality(rows: DataFrame) -> DataFrame:
    """Per customer: rows, invalid rows, exact repeats among valid rows and conflicting re-reads.

    For this report a valid row also needs a numeric kW reading. Header rows
    are counted under the empty customer.
    """
    all_rows = rows.select(
        *CELLS,
        F.when(is_header(trim_white_space(F.col("date"))), F.lit("")).otherwise(
            F.coalesce(trim_white_space(F.col("customer_id")), F.lit(""))
        ).alias("_who"),
    )
    per_customer = all_rows.groupBy("_who").agg(F.count(F.lit(1)).alias("rows"))
    checked = validated(rows).withColumn("_valid", F.col("_valid") & F.col("_kw").isNotNull())
    checked = checked.withColumn("_who", F.coalesce(F.col("_customer"), F.lit("")))
    counts = checked.groupBy("_who").agg(
        F.count(F.when(~F.col("_valid"), F.lit(1))).alias("invalid"),
        F.count(F.when(F.col("_valid"), F.lit(1))).alias("_valid_rows"),
    )
    trimmed_cells = [trim_white_space(F.col(c)).alias(c) for c in CELLS]
    distinct_valid = (
        checked.filter(F.col("_valid"))
        .select("_who", "_day", "_hour", "_kw", *trimmed_cells)
        .distinct()
    )
    distinct_counts = distinct_valid.groupBy("_who").agg(F.count(F.lit(1)).alias("_distinct"))
    conflicts = (
        distinct_valid.groupBy("_who", "_day", "_hour")
        .agg(F.count_distinct("_kw").alias("_kws"))
        .filter(F.col("_kws") > 1)
        .groupBy("_who")
        .agg(F.count(F.lit(1)).alias("conflicts"))
    )
    return (
        per_customer.join(counts, "_who", "left")
        .join(distinct_counts, "_who", "left")
        .join(conflicts, "_who", "left")
        .select(
            F.col("_who").alias("customer_id"),
            "rows",
            F.coalesce(F.col("invalid"), F.lit(0)).cast("bigint").alias("invalid"),
            (F.coalesce(F.col("_valid_rows"), F.lit(0)) - F.coalesce(F.col("_distinct"), F.lit(0)))
            .cast("bigint")
            .alias("repeats"),
            F.coalesce(F.col("conflicts"), F.lit(0)).cast("bigint").alias("conflicts"),
        )
    )


def meter_daily_load(rows: DataFrame) -> DataFrame:
    """Per customer and day: hours with a value, energy in kWh and the peak hour.

    Identical repeated rows count once; each hour's value is the mean kW of
    its distinct rows. The peak is found with ``max_by`` (ties to the
    earliest hour), which combines map-side.
    """
    checked = validated(rows).filter(F.col("_valid") & F.col("_kw").isNotNull())
    trimmed_cells = [trim_white_space(F.col(c)).alias(c) for c in CELLS]
    distinct = checked.select("_customer", "_day", "_hour", "_kw", *trimmed_cells).distinct()
    hourly = distinct.groupBy("_customer", "_day", "_hour").agg(F.avg("_kw").alias("hour_kw"))
    daily = hourly.groupBy("_customer", "_day").agg(
        F.count(F.lit(1)).cast("int").alias("hours"),
        F.sum("hour_kw").alias("kwh"),
        F.max_by(
            F.struct(F.col("_hour").alias("h"), F.col("hour_kw").alias("kw")),
            F.struct(F.col("hour_kw"), (-F.col("_hour")).alias("earlier")),
        ).alias("peak"),
    )
    return daily.select(
        F.col("_customer").alias("customer_id"),
        F.col("_day").alias("day"),
        "hours",
        "kwh",
        F.col("peak.h").cast("int").alias("peak_hour"),
        F.col("peak.kw").alias("peak_kw"),
    )
