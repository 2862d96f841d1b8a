"""Which patients were near each other at about the same time.

Messages are put into cells of time and place, and contacts are found by an equality join:
the earlier message of a contact goes to every cell that its later one can lie in. Cells
are as long as the greatest time between the two and twice as wide as their greatest
distance, so these are two cells at most along each axis. Pairs are counted per pair
of patients before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.json import field_text
from sensorlake.operators.messages import event_time, messages
from sensorlake.operators.readings import data_reading

METRES_PER_DEGREE = 111_300


def patient_contacts(records: DataFrame, topic: str = "patients", metres: float = 200, minutes: float = 15) -> DataFrame:
    """``patient_a``, ``patient_b``, ``contacts``, ``first_time``, ``last_time`` and ``min_metres`` of each pair of patients.

    A contact is a message of each at most ``metres`` and ``minutes`` apart. Distances
    are straight lines in degrees. Messages equal in patient, time and place count once.
    """
    place = {x: data_reading(x) for x in ("latitude", "longitude")}
    read = messages(records, topic, patient=field_text("msg", "$.guid"), time=event_time("msg"), **place)
    places = ["patient", "time", "latitude", "longitude"]
    seen = read.select(places).where(" and ".join(f"{x} is not null" for x in places)).distinct()
    # A little farther than the limit, so that rounding never leaves a contact's cell out.
    reach, micros = metres / METRES_PER_DEGREE * 1.001, int(minutes * 60_000_000)
    # Each axis with how far contacts lie before and after a message, and the length of a cell.
    axes = {
        "t": (F.unix_micros("time"), 0, micros, micros + 1),
        "y": (F.col("latitude"), reach, reach, 2 * reach),
        "x": (F.col("longitude"), reach, reach, 2 * reach),
    }
    # No cell is null, and coalesce says so. Else Spark adds a filter to this side of the join only and decodes all messages once more for the other.
    own = seen.select("*", *(F.coalesce(F.floor(at / length), F.lit(0)).alias(name) for name, (at, _, _, length) in axes.items()))
    near = seen
    for name, (at, before, after, length) in axes.items():
        cell, first, last = (F.floor(x / length) for x in (at, at - before, at + after))
        near = near.withColumn(name, F.explode(F.array(cell, F.nullif(first, cell), F.nullif(last, cell))))  # the join drops nulls
    near = near.toDF(*(x if x in axes else f"other_{x}" for x in near.columns))
    apart = METRES_PER_DEGREE * F.sqrt((F.col("latitude") - F.col("other_latitude")) ** 2 + (F.col("longitude") - F.col("other_longitude")) ** 2)
    later = F.unix_micros("time") - F.unix_micros("other_time")
    once = (later > 0) | ((later == 0) & (F.col("other_patient") < F.col("patient")))
    pairs = near.join(own, list(axes)).where((later <= micros) & once & (F.col("patient") != F.col("other_patient")))
    pairs = pairs.withColumn("apart", apart).where(F.col("apart") <= metres)
    return pairs.groupBy(F.least("patient", "other_patient").alias("patient_a"), F.greatest("patient", "other_patient").alias("patient_b")).agg(
        F.count("*").alias("contacts"),
        F.min("other_time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.min("apart").alias("min_metres"),
    )
