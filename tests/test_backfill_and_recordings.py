"""Repairing annotations, comparing models, and recordings turned into events."""

import json
import os
import sys

import pytest
from oracle import duck_rows, same_rows
from pyspark import cloudpickle

from questlog.plans import folder, jobs
from questlog.sources.transcripts import read_transcript_files

# Models defined here run on Python workers, which cannot import this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (folder.enrichment_backfill, folder.BACKFILLED_EVENTS_SQL),
        (folder.model_switch_compare, folder.MODEL_DIFFERENCES_SQL),
        (lambda spark, path: folder.recording_to_events(spark, path).drop("ingest_ts"), folder.RECORDED_EVENTS_SQL),
    ],
)
def test_matches_reference_sql(spark, data_root, name, query, sql):
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    rows = query(spark, path).collect()
    ok, detail = same_rows(rows, duck_rows(path, sql))
    assert rows and ok, detail


class LoggingModel:
    """Keeps every made-up sentence, lists its context as the hint and logs each call."""

    def __init__(self, log):
        self.log = log

    def __call__(self, request):
        with open(self.log, "a") as out:
            out.write(request["text"] + "\n")
        return json.dumps({"is_game_event": True, "dm_hint": ",".join(c["text"] for c in request["context"])})


def test_backfill_asks_once_and_only_where_no_answer_can_be_used(spark, scratch):
    # Made-up messages: a kept, b dropped, c never asked, d only failed, e answered before a later failure.
    raw = spark.createDataFrame(
        [("t", 0, i, json.dumps({"t": f"{i}", "text": text, "session_id": "s"}).encode()) for i, text in enumerate("abcde")],
        "topic string, partition int, offset long, value binary",
    ).selectExpr("*", "cast(null AS binary) AS key", "timestamp_seconds(offset) AS timestamp")
    kept, dropped = '{"is_game_event": true, "character": "Kira"}', '{"is_game_event": false}'
    calls = spark.createDataFrame(
        [(1, 0, kept, None, 10), (2, 1, dropped, None, 10), (3, 3, None, "timeout", 10), (4, 3, "no json", None, 11),
         (5, 4, kept, None, 10), (6, 4, None, "timeout", 12)],
        "call_id long, offset long, reply string, error string, at long",
    ).selectExpr("*", "'t' AS topic", "0 AS partition", "timestamp_seconds(at) AS requested_at", "500 AS latency_ms")
    log = os.path.join(scratch, "calls")
    out = jobs.enrichment_backfill(raw, calls, LoggingModel(log), os.path.join(scratch, "events")).orderBy("offset")
    assert [(r.raw_text, r.character, r.dm_hint, r.asked) for r in out.collect()] == [
        ("a", "Kira", "", False), ("c", "", "a", True), ("d", "", "a,c", True), ("e", "Kira", "", False)]
    assert [r.ingest_ts[17:23] for r in out.collect()] == ["10.500", "02.000", "03.000", "10.500"]
    with open(log) as asked:
        assert asked.read().split() == ["c", "d"]


def _recognised(*texts):
    return json.dumps({"segments": [{"start": float(i), "text": text} for i, text in enumerate(texts)]}).encode()


def test_two_paths_of_a_session_make_two_files_and_share_one_context(spark, scratch):
    # Made-up recordings; request 3 replaces request 2, request 4 fails.
    media = spark.createDataFrame(
        [("/m/1", _recognised("uno", "due")), ("/m/2", _recognised("vecchio")), ("/m/3", _recognised("tre"))],
        "path string, content binary",
    )
    first, second = "x/session_id=s/a.jsonl", "x/session_id=s/b.jsonl"
    requests = spark.createDataFrame(
        [(1, "/m/1", first, 1), (2, "/m/2", second, 1), (3, "/m/3", second, 2), (4, "/m/none", second, 3)],
        "request_id long, source string, out_path string, at long",
    ).selectExpr("*", "cast(null AS string) AS clip_start", "cast(null AS string) AS clip_end",
                 "timestamp_seconds(at) AS requested_at")
    catalog = spark.createDataFrame([("s", "Valle")], "session_id string, campaign string")
    out, log = os.path.join(scratch, "transcripts"), os.path.join(scratch, "calls")
    events, failures = jobs.recording_to_events(requests, media, catalog, LoggingModel(log), out)
    assert sorted((r.request_id, r.seq, r.campaign, r.raw_text, r.dm_hint) for r in events.collect()) == [
        (1, 1, "Valle", "uno", ""), (1, 2, "Valle", "due", "uno"), (3, 1, "Valle", "tre", "uno,due")]
    assert [(r.request_id, r.reason) for r in failures.collect()] == [(4, "no_recording")]
    written = {}
    for r in read_transcript_files(spark, out).orderBy("path", "line_no").collect():
        written.setdefault(r.path, []).append(json.loads(r.line)["text"])
    assert sorted(written.values()) == [["tre"], ["uno", "due"]]
