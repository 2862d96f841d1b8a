"""Bucketed operators give the same answer whatever the bucket size.

Tiny buckets and blocks put almost every neighbour pair across a bucket
boundary, so the carried summary rows do the work.
"""

from helpers import assert_same
from sensorlake.operators import devices, health, stats
from sensorlake.operators.reassembly import reassemble
from sensorlake.operators.readings import batch_totals
from sensorlake.sources.tables import read_table


def test_transitions_and_gaps_with_tiny_buckets(spark, folder):
    records = read_table(spark, folder, "sensor_records")
    for fn in (health.health_transitions, devices.device_silence_gaps):
        small = fn(records, bucket_seconds=1)
        big = fn(records, bucket_seconds=86_400 * 365)
        assert_same(small, [r.asDict() for r in big.collect()])


def test_reassembly_with_tiny_blocks(spark, folder):
    lines = read_table(spark, folder, "line_records")
    cols = ["topic", "partition", "first_offset", "msg_index", "last_offset", "lines", "message"]
    small = reassemble(lines, block_size=3).select(*cols)
    big = reassemble(lines, block_size=10**12).select(*cols)
    assert_same(small, [r.asDict() for r in big.collect()])


def test_running_aggregate_with_tiny_buckets(spark, folder):
    batches = batch_totals(read_table(spark, folder, "sensor_records"))
    small = stats.running_aggregate(batches, "batch_start", sums=["batch_count"], maxes=["batch_peak"], bucket_seconds=2)
    big = stats.running_aggregate(batches, "batch_start", sums=["batch_count"], maxes=["batch_peak"], bucket_seconds=10**9)
    assert_same(small, [r.asDict() for r in big.collect()])
