"""Streams give the batch result for any split into micro-batches, across restarts."""

import glob
import json
import os
import sys
import time

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F

from questlog.models import KeywordModel
from questlog.operators.dashboard import events_over_time_by_risk, index_prepare
from questlog.operators.enrich import model_enrich
from questlog.schemas import TRANSPORT
from questlog.sources.topic import enriched_decode, event_decode, event_stream_source
from questlog.streaming import enrich as stream_jobs
from questlog.streaming import indexing

# Models defined here run on Python workers, which cannot import this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOW = {"availableNow": True}


class ContextCountModel:
    """Keeps a made-up sentence when it holds a digit; its hint counts the context it saw."""

    def __call__(self, request):
        keep = any(ch.isdigit() for ch in request["text"])
        return json.dumps({"is_game_event": keep, "dm_hint": str(len(request["context"]))})


def _messages(spark):
    # Made-up topic messages for three sessions (one of them null) plus one broken value.
    rows, offsets = [], {}
    texts = ["tira 3", "ciao", "tira 13", "ok 20 danni", "mah", "prova 7", "tira 31", "bene", "tira 2"]
    for i in range(60):
        session = ["s1", "s2", None][i % 3]
        partition = 0 if session == "s1" else 1
        offset = offsets.get(partition, 0)
        offsets[partition] = offset + 1
        value = json.dumps({"t": f"00:00:{i:02d}", "text": texts[i % len(texts)], "session_id": session}).encode()
        rows.append((session.encode() if session else None, value, "events", partition, offset, None, 0))
    rows.append((None, b"not json", "events", 1, offsets[1], None, 0))
    return spark.createDataFrame(rows, TRANSPORT)


def _stage(rows, folder, per_file, clock):
    before = set(glob.glob(os.path.join(folder, "*.parquet")))
    rows.orderBy("partition", "offset").coalesce(1).write.mode("append").option("maxRecordsPerFile", per_file).parquet(folder)
    for path in sorted(set(glob.glob(os.path.join(folder, "*.parquet"))) - before):
        clock[0] += 5
        os.utime(path, (clock[0], clock[0]))


def _run_in_two_phases(spark, messages, scratch, start, per_file=7):
    source = os.path.join(scratch, "topic")
    clock = [time.time() - 3600]
    for phase in (messages.filter("partition = 0"), messages.filter("partition = 1")):
        _stage(phase, source, per_file, clock)
        for query in start(source):
            query.awaitTermination()
    return source


def test_stream_context_state_equals_batch(spark, scratch):
    messages = _messages(spark)
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "checkpoint")

    def start(source):
        stream = event_stream_source(spark, source, fmt="parquet", max_per_batch=7)
        return [stream_jobs.annotate_stream(stream, ContextCountModel(), sink, checkpoint, trigger=NOW)]

    _run_in_two_phases(spark, messages, scratch, start)
    streamed = spark.read.parquet(sink)
    batch = model_enrich(event_decode(messages), ContextCountModel())
    columns = ["partition", "offset", "session_id", "context", "error", "kept", "dm_hint"]
    assert sorted(streamed.select(*columns).collect()) == sorted(batch.select(*columns).collect())
    assert streamed.count() == 60
    commits = glob.glob(os.path.join(checkpoint, "commits", "*"))
    assert len(commits) >= 4


def test_stream_enrich_publishes_kept_rows_and_rejects(spark, scratch):
    messages = _messages(spark)
    sink, rejects, checkpoint = (os.path.join(scratch, n) for n in ("sink", "rejects", "checkpoint"))

    def start(source):
        stream = event_stream_source(spark, source, fmt="parquet", max_per_batch=7)
        return list(stream_jobs.stream_enrich(stream, KeywordModel(), sink, checkpoint, rejects, trigger=NOW))

    _run_in_two_phases(spark, messages, scratch, start)
    published = spark.read.parquet(sink).withColumn("topic", F.lit("enriched")).withColumn("timestamp", F.lit(None).cast("timestamp"))
    decoded = enriched_decode(published)
    batch = model_enrich(event_decode(messages), KeywordModel()).filter("kept")
    assert sorted((r.partition, r.offset, r.party_risk) for r in decoded.collect()) == sorted(
        (r.partition, r.offset, r.party_risk) for r in batch.collect()
    )
    assert [r.reason for r in spark.read.parquet(rejects).collect()] == ["not_json"]


def test_live_dashboard_counts_continue_after_restart(spark, scratch):
    # Made-up enriched documents spread over three hours.
    rows = []
    for i in range(30):
        doc = {"session_id": "s", "party_risk": ["low", "high", None][i % 3], "ingest_ts": f"2026-03-02T{10 + i % 3:02d}:00:{i:02d}Z"}
        rows.append((None, json.dumps(doc).encode(), "enriched", i % 2, i // 2, None, 0))
    feed = spark.createDataFrame(rows, TRANSPORT)
    panel, checkpoint = os.path.join(scratch, "panel"), os.path.join(scratch, "checkpoint")

    def start(source):
        stream = event_stream_source(spark, source, fmt="parquet", max_per_batch=7)
        query = indexing.live_dashboard(stream, panel, checkpoint, trigger={"processingTime": "1 second"})
        query.processAllAvailable()
        query.stop()
        return []

    _run_in_two_phases(spark, feed, scratch, start)
    got = sorted(tuple(r) for r in indexing.read_panel(spark, panel).collect())
    expected = sorted(tuple(r) for r in events_over_time_by_risk(index_prepare(enriched_decode(feed))).collect())
    assert got == expected


def test_all_chatter_batches_write_nothing(spark, scratch):
    # Made-up chatter with no numbers, so the keyword model drops every row.
    rows = [(b"s", json.dumps({"t": f"00:00:0{i}", "text": "ciao a tutti", "session_id": "s"}).encode(), "events", 0, i, None, 0)
            for i in range(6)]
    chatter = spark.createDataFrame(rows, TRANSPORT)
    sink, rejects, checkpoint = (os.path.join(scratch, n) for n in ("sink", "rejects", "checkpoint"))

    def start(source):
        stream = event_stream_source(spark, source, fmt="parquet", max_per_batch=3)
        return list(stream_jobs.stream_enrich(stream, KeywordModel(), sink, checkpoint, rejects, trigger=NOW))

    source = os.path.join(scratch, "topic")
    _stage(chatter, source, 3, [time.time() - 60])
    for query in start(source):
        query.awaitTermination()
    assert not os.path.exists(sink)


def test_idle_timeout_keeps_results(spark, scratch):
    messages = _messages(spark)
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "checkpoint")
    source = os.path.join(scratch, "topic")
    clock = [time.time() - 3600]
    for phase in (messages.filter("partition = 0"), messages.filter("partition = 1")):
        _stage(phase, source, 7, clock)
        stream = event_stream_source(spark, source, fmt="parquet", max_per_batch=7)
        annotated = stream_jobs.stream_context_state(event_decode(stream), ContextCountModel(), idle_timeout="1 hour")
        query = (
            annotated.drop("reply").writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(processingTime="1 second").start(sink)
        )
        # With state timeouts every trigger runs a batch, so wait for the input
        # rows to be consumed instead of waiting for an idle stream.
        expected = phase.count()
        deadline = time.time() + 120
        while sum(p["numInputRows"] for p in query.recentProgress) < expected and time.time() < deadline:
            time.sleep(0.5)
        query.stop()
    batch = model_enrich(event_decode(messages), ContextCountModel())
    columns = ["partition", "offset", "context", "kept", "dm_hint"]
    assert sorted(spark.read.parquet(sink).select(*columns).collect()) == sorted(batch.select(*columns).collect())


def test_long_sessions_are_folded_in_slices():
    # Made-up sentences that arrive in mixed order; the first chunk has no text at all.
    size = 2 * stream_jobs._SLICE + 5
    rows = pd.DataFrame({"partition": 0, "offset": [i * 7 % size for i in range(size)]})
    rows["text"] = [None if i < 10 else f"è {i}" for i in range(size)]
    slices = list(stream_jobs.arrival_slices(iter([rows[:10], rows[10:3000], rows[3000:]])))
    assert [len(s) for s in slices] == [stream_jobs._SLICE, stream_jobs._SLICE, 5]
    found = pd.concat(slices)
    assert found["offset"].tolist() == list(range(size))
    assert found["text"].tolist() == rows.sort_values("offset")["text"].tolist()


def test_waiting_rows_of_a_session_take_no_memory():
    # Made-up sentences of 500 characters, 20 MB in all; the two partitions arrive in turn.
    chunks = (
        pd.DataFrame({"partition": [0, 1] * 1000, "offset": range(i * 2000, i * 2000 + 2000), "text": [f"{i:0500d}"] * 2000}) for i in range(20)
    )
    before = pa.total_allocated_bytes()
    count, last = 0, (-1, -1)
    for rows in stream_jobs.arrival_slices(chunks):
        assert pa.total_allocated_bytes() - before < 5_000_000
        places = list(zip(rows["partition"], rows["offset"]))
        assert [last, *places] == sorted([last, *places])
        assert [int(text) for text in rows["text"]] == [offset // 2000 for _, offset in places]
        count, last = count + len(rows), places[-1]
    assert count == 40_000
