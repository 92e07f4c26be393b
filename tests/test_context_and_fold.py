import json
import random
import sys

from pyspark import cloudpickle

from questlog.models import KeywordModel
from questlog.operators.enrich import model_enrich
from questlog.operators.messages import context_window

# Models defined here run on Python workers, which cannot import this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTCOMES = {1: "kept", 2: "dropped", 3: "fail", 4: "kept", 5: "kept", 6: "kept", 7: "kept", 8: "kept"}


class ScriptedModel:
    """Keeps, drops or fails each made-up sentence as its text says."""

    def __call__(self, request):
        outcome = request["text"].split()[0]
        if outcome == "fail":
            raise RuntimeError("made-up failure")
        return json.dumps({"is_game_event": outcome == "kept", "dm_hint": ",".join(c["t"] for c in request["context"])})


def _events(spark, sessions=("s1",), shuffle=False):
    rows = []
    for s_index, session in enumerate(sessions):
        for seq, outcome in OUTCOMES.items():
            rows.append((session, 0, seq * 10 + s_index, f"{seq:02d}", f"{outcome} riga {seq}"))
    if shuffle:
        random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, "session_id string, partition int, offset long, t string, text string")


def _contexts(df, column="context"):
    return {(r.session_id, int(r.t)): [int(c.t) for c in r[column]] for r in df.collect()}


KEPT = {1: [], 2: [1], 3: [1], 4: [1, 3], 5: [1, 3, 4], 6: [1, 3, 4, 5], 7: [1, 3, 4, 5, 6], 8: [3, 4, 5, 6, 7]}
SEEN = {1: [], 2: [1], 3: [1, 2], 4: [1, 2, 3], 5: [1, 2, 3, 4], 6: [1, 2, 3, 4, 5], 7: [2, 3, 4, 5, 6], 8: [3, 4, 5, 6, 7]}


def test_kept_context_depends_on_earlier_verdicts(spark):
    out = model_enrich(_events(spark, shuffle=True), ScriptedModel(), carry=["t"])
    got = _contexts(out)
    assert {k[1]: v for k, v in got.items()} == KEPT
    errors = {int(r.t): r.error for r in out.collect()}
    assert errors[3] is not None and all(errors[k] is None for k in errors if k != 3)
    fallback = [r for r in out.collect() if r.t == "03"][0]
    assert fallback.kept and fallback.party_risk == "unknown" and fallback.dm_hint == "(suggerimento non disponibile)"


def test_seen_context_ignores_verdicts(spark):
    out = model_enrich(_events(spark, shuffle=True), ScriptedModel(), context="seen", carry=["t"])
    assert {k[1]: v for k, v in _contexts(out).items()} == SEEN


def test_interleaved_sessions_keep_their_own_context(spark):
    out = model_enrich(_events(spark, sessions=("s1", "s2", None), shuffle=True), ScriptedModel(), carry=["t"])
    got = _contexts(out)
    for session in ("s1", "s2", None):
        assert {k[1]: v for k, v in got.items() if k[0] == session} == KEPT


def test_context_window_with_known_verdicts_reproduces_the_fold(spark):
    events = _events(spark, sessions=("s1", None), shuffle=True)
    folded = model_enrich(events, ScriptedModel(), carry=["t"])
    verdicts = folded.select("partition", "offset", "kept")
    windows = context_window(events, kept=verdicts)
    by_key = {(r.session_id, r.offset): r for r in windows.collect()}
    for r in folded.collect():
        assert [c.t for c in by_key[(r.session_id, r.offset)].context_kept] == [c.t for c in r.context]
    assert {k[1]: [int(c.t) for c in v.context_seen] for k, v in by_key.items() if k[0] == "s1"} == {
        seq * 10: SEEN[seq] for seq in SEEN
    }


class FeedbackModel:
    """Keeps a made-up row only while its context has fewer than two entries; always drops row 1."""

    def __call__(self, request):
        keep = request["text"] != "r1" and len(request["context"]) < 2
        return json.dumps({"is_game_event": keep})


def test_feedback_case_separates_fold_from_window(spark):
    rows = [("s", 0, i, f"{i:02d}", f"r{i}") for i in range(1, 6)]
    events = spark.createDataFrame(rows, "session_id string, partition int, offset long, t string, text string")
    kept = sorted(r.offset for r in model_enrich(events, FeedbackModel()).filter("kept").collect())
    seen = sorted(r.offset for r in model_enrich(events, FeedbackModel(), context="seen").filter("kept").collect())
    assert kept == [2, 3]
    assert seen == [2]


def test_one_model_call_per_row(spark):
    rows = [(f"s{i % 3}", i % 2, i, "00:00:01", f"tira {i}") for i in range(200)]
    events = spark.createDataFrame(rows, "session_id string, partition int, offset long, t string, text string")
    out = model_enrich(events, KeywordModel())
    assert out.count() == 200
    assert out.select("partition", "offset").distinct().count() == 200


def test_keyword_model_reply_shapes():
    model = KeywordModel()
    assert json.loads(model({"text": "ok va bene", "context": []})) == {"is_game_event": False}
    fenced = model({"text": "Thorin attacca, tira 16", "context": [{"t": "00:00:01", "text": "x"}, {"t": None, "text": "y"}]})
    assert fenced.startswith("```json")
    body = json.loads(fenced.strip("`").removeprefix("json"))
    assert body["character"] == "Thorin" and body["roll_type"] == "attack" and body["party_risk"] == "medium"
    assert body["dm_hint"] == "00:00:01,"
    try:
        model({"text": "tiro 13", "context": []})
        raise AssertionError("expected a failure")
    except RuntimeError:
        pass


def test_sessions_spanning_arrow_batches_keep_their_context(spark):
    events = _events(spark, sessions=("s1", "s2", None), shuffle=True)
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = _contexts(model_enrich(events, ScriptedModel(), carry=["t"], partitions=2, concurrency=4))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    for session in ("s1", "s2", None):
        assert {k[1]: v for k, v in got.items() if k[0] == session} == KEPT
