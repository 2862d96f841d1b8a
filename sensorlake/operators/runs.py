"""Unbroken runs of one state in the history of a device, and episodes of failure behind noisy reports.

A device's history is cut into buckets of time, so that a busy one is spread over many
tasks. Each bucket has a summary that can be joined to the next one's; only
summaries are put in order for a whole device.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.json import field_text, reading, string_field
from sensorlake.operators.health import unhealthy
from sensorlake.operators.messages import device_id, event_time, messages
from sensorlake.operators.readings import vitals_out_of_range

MSG = "msg"


def time_bucket(time: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(seconds * 1_000_000))


def runs(events: DataFrame, keys: list[str], time: str, ties: list[str], state: str, bucket_seconds: int = 60) -> DataFrame:
    """``keys``, ``run`` from 1, ``state``, ``start_time``, ``end_time`` and ``messages`` of each run.

    Events of a key are in order of ``time`` and then ``ties``; a run ends where the state
    changes. Runs are numbered inside each bucket first. A bucket's summary has its
    first and last state and its number of runs, which give the number that its first run
    has in the whole history: the same as the last one before it if the state goes on.
    """
    order = [time, *ties]
    own = [*keys, "_bucket"]
    inside = Window.partitionBy(*own).orderBy(*order)
    changed = F.coalesce(F.col(state) != F.lag(state).over(inside), F.lit(True)).cast("int")
    numbered = (
        events.withColumn("_bucket", time_bucket(F.col(time), bucket_seconds))
        .withColumn("_changed", changed)
        .withColumn("_run", F.sum("_changed").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    )
    parts = numbered.groupBy(*own, "_run").agg(
        F.first(state).alias("state"), F.min(time).alias("start_time"), F.max(time).alias("end_time"), F.count("*").alias("messages")
    )
    summaries = parts.groupBy(*own).agg(
        F.min_by("state", "_run").alias("_first"), F.max_by("state", "_run").alias("_last"), F.max("_run").alias("_runs")
    )
    history = Window.partitionBy(*keys).orderBy("_bucket")
    goes_on = F.coalesce(F.col("_first") == F.lag("_last").over(history), F.lit(False)).cast("int")
    before = summaries.withColumn("_new", F.col("_runs") - goes_on).select(
        *own, (F.sum("_new").over(history.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_runs")).alias("_before")
    )
    return (
        parts.join(before, own)
        .groupBy(*keys, (F.col("_before") + F.col("_run")).alias("run"))
        .agg(
            F.first("state").alias("state"), F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("messages").alias("messages")
        )
    )


def device_state_changes(records: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Runs of messages with the same alert state, ``on`` or ``off``, of every device and topic.

    A vehicle is on when it reports low fuel, a temperature sensor above 85, a patient
    with vital signs out of range, and a health check when it reads unhealthy. Messages
    without a device, an event time or a value to judge are left out.
    """
    low, temperature, body, heart = (reading(MSG, f"$.payload.data.{x}") for x in ("low", "temperature", "bodytemperature", "heartrate"))
    rules = {
        "vehicles": (low == 1, low.isNotNull()),
        "temperature": (temperature > 85, temperature.isNotNull()),
        "patients": (vitals_out_of_range(body, heart), body.isNotNull() | heart.isNotNull()),
        "health": (unhealthy(string_field(MSG, "$.payload.isHealthy")), field_text(MSG, "$.payload.isHealthy").isNotNull()),
    }
    alert = F.lit(None).cast("boolean")
    for topic, (on, known) in rules.items():
        alert = F.when((F.col("topic") == topic) & known, F.coalesce(on, F.lit(False))).otherwise(alert)
    found = messages(records, list(rules), device_id=device_id(), event_time=event_time(MSG), alert=alert).dropna(subset=["device_id", "event_time", "alert"])
    states = found.withColumn("state", F.when(F.col("alert"), "on").otherwise("off"))
    return runs(states, ["topic", "device_id"], "event_time", ["timestamp", "partition", "offset", "msg_index"], "state", bucket_seconds)


class Wear(NamedTuple):
    """How likely it is, at each check, that a device has failed or been repaired since the last, and that the report is wrong."""

    fails: float = 0.05
    repaired: float = 0.2
    wrong: float = 0.03


def checked_states(checks: DataFrame, wear: Wear, bucket_seconds: int) -> DataFrame:
    """``checks`` (device_id, event_time, bad) with ``failed``, of each device's most probable course of states.

    Costs are negative logarithms of probabilities. The cheapest ways through a bucket, from
    each state before it to each at its end, are a table of two by two. Chained over a device's
    buckets, forwards and backwards, these give the cost of what lies before and after every
    bucket; within it each check then takes the state of the cheapest course through it.
    """
    move = [[-math.log(1 - wear.fails), -math.log(wear.fails)], [-math.log(wear.repaired), -math.log(1 - wear.repaired)]]
    right, wrong = -math.log(1 - wear.wrong), -math.log(wear.wrong)
    unreachable = F.lit(1e300)

    def seen(bad: Column, state: int) -> Column:
        return F.when(bad == F.lit(bool(state)), right).otherwise(wrong)

    def forward(costs: Column, bad: Column) -> Column:
        return F.array(*(F.least(costs[0] + move[0][s], costs[1] + move[1][s]) + seen(bad, s) for s in (0, 1)))

    def backward(costs: Column, bad: Column) -> Column:
        """The cost of a check and what follows it, by the state before the check."""
        return F.array(*(F.least(*(F.lit(move[s][t]) + seen(bad, t) + costs[t] for t in (0, 1))) for s in (0, 1)))

    def steps(costs: Column, rows: Column, step) -> Column:
        """The costs after each row, beginning with ``costs``."""
        return F.aggregate(rows, F.array(costs), lambda found, x: F.concat(found, F.array(step(F.element_at(found, -1), x))))

    start = [F.array(F.lit(0.0), unreachable), F.array(unreachable, F.lit(0.0))]
    bucket = ["device_id", "_bucket"]
    buckets = checks.withColumn("_bucket", time_bucket(F.col("event_time"), bucket_seconds)).groupBy(*bucket).agg(
        F.array_sort(F.collect_list(F.struct("event_time", "bad"))).alias("checks")
    )
    through = buckets.select(*bucket, F.array(*(F.aggregate("checks", x, lambda costs, y: forward(costs, y["bad"])) for x in start)).alias("through"))
    whole = through.groupBy("device_id").agg(F.array_sort(F.collect_list(F.struct("_bucket", "through"))).alias("all"))
    before = steps(start[0], F.col("all"), lambda costs, x: F.array(*(F.least(costs[0] + x["through"][0][s], costs[1] + x["through"][1][s]) for s in (0, 1))))
    after = steps(F.array(F.lit(0.0), F.lit(0.0)), F.reverse("all"), lambda costs, x: F.array(*(F.least(x["through"][s][0] + costs[0], x["through"][s][1] + costs[1]) for s in (0, 1))))
    zipped = F.arrays_zip(F.col("all"), F.slice(before, 1, F.size("all")).alias("before"), F.slice(F.reverse(after), 2, F.size("all")).alias("after"))
    around = whole.select("device_id", F.explode(zipped).alias("x")).select("device_id", "x.all._bucket", "x.before", "x.after")
    reports = F.transform("checks", lambda x: x["bad"])
    ways = buckets.join(around, bucket).select(
        "device_id", "checks",
        F.slice(steps(F.col("before"), reports, forward), 2, F.size("checks")).alias("so_far"),
        F.slice(F.reverse(steps(F.col("after"), F.reverse(reports), backward)), 2, F.size("checks")).alias("to_come"),
    )
    each = ways.select("device_id", F.explode(F.arrays_zip("checks", "so_far", "to_come")).alias("x"))
    cost = [F.col("x.so_far")[s] + F.col("x.to_come")[s] for s in (0, 1)]
    return each.select("device_id", F.col("x.checks.event_time").alias("event_time"), (cost[1] < cost[0]).alias("failed"))


def failure_episodes(records: DataFrame, topic: str = "status", wear: Wear = Wear(), bucket_seconds: int = 3600) -> DataFrame:
    """Each device's unbroken runs of failed checks, with the hours to the failure and to the repair.

    Reports of one device at one time are one check, bad if any of them is. Single wrong
    reports are smoothed by a hidden Markov model of a device that fails and is repaired.
    """
    status = string_field(MSG, "$.payload.isHealthy")
    found = messages(records, topic, device_id=field_text(MSG, "$.deviceId"), event_time=event_time(MSG), status=status)
    known = found.where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull() & F.col("status").isin("true", "false"))
    checks = known.groupBy("device_id", "event_time").agg(F.max(F.col("status") == "false").alias("bad"))
    states = checked_states(checks, wear, bucket_seconds)
    found = runs(states, ["device_id"], "event_time", [], "failed", bucket_seconds)
    history = Window.partitionBy("device_id").orderBy("run")
    repaired, since = F.lead("start_time").over(history), F.coalesce(F.lag("start_time").over(history), "start_time")

    def hours(start: str, end: str) -> Column:
        return (F.unix_micros(end) - F.unix_micros(start)) / 3_600_000_000

    episodes = found.select("device_id", "run", "state", "messages", "start_time", repaired.alias("repaired_at"), since.alias("since")).where("state")
    # Working and failed runs take turns, so every second run is an episode.
    return episodes.select(
        "device_id", F.ceil(F.col("run") / 2).alias("episode"), F.col("start_time").alias("failed_at"), "repaired_at", F.col("messages").alias("checks"),
        hours("since", "start_time").alias("hours_to_failure"), hours("start_time", "repaired_at").alias("hours_to_repair"),
    )
