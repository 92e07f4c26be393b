"""A folder of topic rows as a stream of messages: capped batches, restarts, late starts. All messages are made up for the test."""

import os

import pytest

from questlog.schemas import TRANSPORT
from questlog.sources.topic import event_stream_source
from questlog.sources.topic_folder import MessageReader


def messages(spark, partition, offsets):
    return spark.createDataFrame([(None, f"{partition}:{o}".encode(), "events", partition, o, None, 0) for o in offsets], TRANSPORT)


def run(spark, source, scratch, **options):
    """Read what is there and stop; returns the sizes of this run's micro-batches."""
    stream = event_stream_source(spark, source, fmt="topic_folder", **options)
    sizes = []

    def keep(batch, number):
        sizes.append(batch.count())
        batch.write.mode("append").parquet(os.path.join(scratch, "sink"))

    query = stream.writeStream.foreachBatch(keep).option("checkpointLocation", os.path.join(scratch, "checkpoint")).start()
    query.processAllAvailable()
    query.stop()
    return sizes


def read(spark, scratch):
    return sorted((r["partition"], r["offset"], bytes(r["value"]).decode()) for r in spark.read.parquet(os.path.join(scratch, "sink")).collect())


@pytest.mark.parametrize("starting", ["earliest", "latest"])
def test_batches_are_capped_and_restarts_go_on(spark, scratch, starting):
    source = os.path.join(scratch, "topic")
    # Offsets have gaps, and one file holds both partitions.
    messages(spark, 0, [0, 1, 5, 90]).union(messages(spark, 1, [7])).coalesce(1).write.parquet(source)
    first = run(spark, source, scratch, max_per_batch=2, starting=starting)
    messages(spark, 0, range(91, 96)).coalesce(1).write.mode("append").parquet(source)
    second = run(spark, source, scratch, max_per_batch=2, starting=starting)
    assert max(first + second) <= 2 and sum(second) == 5
    old = [(0, 0), (0, 1), (0, 5), (0, 90), (1, 7)] if starting == "earliest" else []
    assert read(spark, scratch) == sorted((p, o, f"{p}:{o}") for p, o in [*old, *((0, o) for o in range(91, 96))])


def test_every_partition_gets_its_turn(spark, scratch):
    source = os.path.join(scratch, "topic")
    for partition in range(3):
        messages(spark, partition, range(4)).coalesce(1).write.mode("append").parquet(source)
    reader = MessageReader(source, 2, latest=False)
    steps = [reader.latestOffset() for _ in range(7)]
    assert steps[1] == {"events/0": 1, "events/1": 2, "events/2": 1}
    assert steps[5] == steps[6] == {f"events/{p}": 4 for p in range(3)}


def test_other_streams_start_at_the_earliest_file(spark, scratch):
    with pytest.raises(ValueError):
        event_stream_source(spark, scratch, fmt="parquet", starting="latest")
