import json
import os

from pyspark.sql import functions as F

from questlog.operators.replay import event_envelope, replay_duration_by_session, replay_schedule
from questlog.sources import publish, transcripts


def test_replay_schedule_example(spark):
    rows = [("s", i + 1, t, "x") for i, t in enumerate(["00:00:00", "00:00:16", "00:00:08", "00:00:24", "00:16:40"])]
    events = spark.createDataFrame(rows, "session_id string, seq long, t string, text string")
    out = replay_schedule(events, speed=8).orderBy("seq").collect()
    assert [r.wait_s for r in out] == [0, 2, 0, 2, 30]
    assert [r.release_s for r in out] == [25, 27, 27, 29, 59]
    summary = replay_duration_by_session(replay_schedule(events, speed=8)).collect()[0]
    assert (summary.events, summary.last_release_s, summary.backwards) == (5, 59.0, 1)


def test_replay_schedule_uses_catalog_speed_and_null_times(spark):
    rows = [("s", 1, None, "a"), ("s", 2, "00:00:10", "b"), ("u", 1, "00:00:10", "c"), ("u", 2, "00:00:30", "d")]
    events = spark.createDataFrame(rows, "session_id string, seq long, t string, text string")
    catalog = spark.createDataFrame([("s", "camp", 2.0, None)], "session_id string, campaign string, speed double, start_delay_s double")
    out = {(r.session_id, r.seq): (r.wait_s, r.release_s) for r in replay_schedule(events, catalog).collect()}
    assert out == {("s", 1): (0, 25), ("s", 2): (5, 30), ("u", 1): (0, 25), ("u", 2): (2.5, 27.5)}


def test_replay_schedule_carries_times_and_waits_over_blocks(spark):
    # Made-up times that jump back and forth; a session without an id and one with gaps in its numbers.
    rows = [(name, 3 * i + 1, f"00:{i * 7 % 60:02d}:{i * 13 % 60:02d}", "x") for name in ("s", None) for i in range(40)]
    events = spark.createDataFrame(rows, "session_id string, seq long, t string, text string")
    expected, before, released = {}, {}, {}
    for name, seq, t, _ in rows:
        s = int(t[3:5]) * 60 + int(t[6:])
        wait = min(max((s - before[name]) / 8, 0), 30) if name in before else 0
        released[name] = released.get(name, 25) + wait
        expected[name, seq] = (wait, released[name], s < before[name] if name in before else None)
        before[name] = s
    for block in (1, 7, 50_000):
        found = replay_schedule(events, speed=8, block=block).collect()
        assert {(r.session_id, r.seq): (r.wait_s, r.release_s, r.backwards) for r in found} == expected


def _lines(spark, rows):
    return spark.createDataFrame(rows, "path string, line_no long, line string")


def test_transcript_scan_rejects_and_numbers(spark):
    # Made-up transcript lines with a BOM, blank and padded lines, CR, broken JSON and an extra key.
    a = "transcripts/session_id=s1/a.jsonl"
    b = "transcripts/session_id=s1/b.jsonl"
    rows = [
        (a, 1, '﻿{"t": "00:00:01", "text": "uno"}'),
        (a, 2, "   "),
        (a, 3, '{"t": "00:00:02", "text": "  due  ", "end": 3}\r'),
        (a, 4, '{"t": "00:0'),
        (a, 5, "[1, 2]"),
        (b, 1, '{"text": 7}'),
        (b, 2, '{"t": "00:00:02", "text": "  due  ", "end": 3}\r'),
        ("transcripts/session_id=s2/a.jsonl", 1, '{"t": "01:00", "text": null}'),
    ]
    utterances, rejects = transcripts.transcript_scan(_lines(spark, rows), with_rejects=True)
    got = sorted((r.session_id, r.seq, r.line_no, r.t, r.text) for r in utterances.collect())
    assert got == [
        ("s1", 1, 1, "00:00:01", "uno"),
        ("s1", 2, 3, "00:00:02", "  due  "),
        ("s1", 3, 1, None, "7"),
        ("s1", 4, 2, "00:00:02", "  due  "),
        ("s2", 1, 1, "01:00", None),
    ]
    assert sorted((r.path, r.line_no) for r in rejects.collect()) == [(a, 4), (a, 5)]
    profile = {r.path: r for r in transcripts.transcript_profile(_lines(spark, rows)).collect()}
    assert (profile[a].lines, profile[a].blank, profile[a].rejected, profile[a].repeats) == (5, 1, 2, 0)


def test_transcript_write_round_trip(spark, scratch):
    # Made-up utterances with non-ASCII text, a null time and an inner newline.
    rows = [("s1", 2, None, "ciò è vero"), ("s1", 1, "00:00:01", "riga\ndue"), ("s2", 1, "00:00:09", "Łódź 😅")]
    utterances = spark.createDataFrame(rows, "session_id string, seq long, t string, text string")
    out = os.path.join(scratch, "transcripts")
    transcripts.transcript_write(utterances, out)
    transcripts.transcript_write(utterances, out)
    back = sorted(tuple(r) for r in transcripts.read_written_transcripts(spark, out).collect())
    assert back == [("s1", 1, "00:00:01", "riga\ndue"), ("s1", 2, None, "ciò è vero"), ("s2", 1, "00:00:09", "Łódź 😅")]
    files = [f for f in os.listdir(os.path.join(out, "session_id=s1")) if f.endswith(".json")]
    assert len(files) == 1
    with open(os.path.join(out, "session_id=s1", files[0]), encoding="utf-8") as handle:
        first = handle.readline()
    assert json.loads(first) == {"t": "00:00:01", "text": "riga\ndue"} and "ciò" not in first


def test_event_envelope_and_publish(spark, scratch):
    rows = [("s1", 1, "00:00:01", None), ("s1", 2, "00:00:02", "è"), ("zz", 1, None, "x")]
    utterances = spark.createDataFrame(rows, "session_id string, seq long, t string, text string")
    catalog = spark.createDataFrame([("s1", " Campagna ")], "session_id string, campaign string")
    envelopes = event_envelope(utterances, catalog)
    sink = os.path.join(scratch, "topic")
    publish.event_publish(envelopes, sink)
    back = spark.read.parquet(sink)
    values = {(r.session_id, r.seq): json.loads(bytes(r.value).decode("utf-8")) for r in back.collect()}
    assert values[("s1", 1)] == {"t": "00:00:01", "text": "", "session_id": "s1", "campaign": " Campagna "}
    assert values[("zz", 1)] == {"t": None, "text": "x", "session_id": "zz", "campaign": None}
    assert "è" in bytes(back.filter("seq = 2 AND session_id = 's1'").first().value).decode("utf-8")
    per_session = back.groupBy("session_id").agg(F.countDistinct("partition").alias("k")).collect()
    assert all(r.k == 1 for r in per_session)
    ordered = back.filter("session_id = 's1'").orderBy("offset").collect()
    assert [r.seq for r in ordered] == [1, 2]


def test_session_names_with_signs_read_back(spark, scratch):
    names = ["sera 1", "città", "a:b", "50%", "x+y"]
    utterances = spark.createDataFrame([(n, 1, "00:00:01", "ciao") for n in names], "session_id string, seq long, t string, text string")
    out = os.path.join(scratch, "signs")
    transcripts.transcript_write(utterances, out)
    assert sorted(r.session_id for r in transcripts.read_written_transcripts(spark, out).collect()) == sorted(names)


def test_tasks_share_a_large_transcript(spark, scratch):
    # Made-up lines of unequal length; a carriage return ends no line.
    lines = [json.dumps({"t": None, "text": "x" * (i % 50)}) + "\r" * (i % 3 == 0) for i in range(3000)]
    folder = os.path.join(scratch, "session_id=long")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.jsonl"), "w", encoding="utf-8", newline="") as handle:
        handle.write("\n".join(lines) + "\n")
    sc = spark.sparkContext
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    sc.setJobGroup("shared-transcript", "tasks that read one file")
    try:
        found = transcripts.read_transcript_files(spark, scratch).select("line_no", "line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert [r.line for r in sorted(found)] == lines and {r.line_no for r in found} == set(range(1, 3001))
    tracker = sc.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("shared-transcript") for s in tracker.getJobInfo(job).stageIds]
    assert max(info.numTasks for info in map(tracker.getStageInfo, stages) if info) > 4
