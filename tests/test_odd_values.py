"""Single odd values that must neither stop a job nor be misread. All inputs are made up for the test."""

import pytest
from pyspark.sql import functions as F

from questlog.functions.timecodes import offset_to_seconds
from questlog.operators.replies import parse_reply
from questlog.operators.audits import annotation_domain_audit
from questlog.sources.topic import enriched_decode, event_decode, message_rejects
from questlog.sources.transcripts import transcript_scan
from questlog.streaming.enrich import publish_batches


@pytest.mark.parametrize(
    "text, seconds",
    [("00:00:40", 40), ("00:00:40\n", None), ("9223372036854775807:00:00", None), ("99999999999999999999", None), ("-1", -1)],
)
def test_offsets_never_stop_the_query(spark, text, seconds):
    assert spark.createDataFrame([(text,)], "t string").select(offset_to_seconds(F.col("t"))).first()[0] == seconds


def test_replies_with_half_characters_and_endless_numbers(spark):
    assert parse_reply('{"action": "tira \\ud83d", "roll": "17"}')["action"] == "tira �"
    assert parse_reply('{"action": "\\ud83d\\ude00"}')["action"] == "\U0001f600"
    assert parse_reply('{"roll": "%s"}' % ("9" * 5000))["roll"] is None
    assert parse_reply('{"roll": "-%s5"}' % ("0" * 5000))["roll"] == -5
    assert parse_reply("} {")["error"] == "parse_failed"


def test_a_message_is_one_json_object_and_nothing_else(spark):
    values = ['{"t": "1"}', ' {"t": ["}]"]} ', '{"t": "1"}] junk', '{"t": "1"}} junk', '{"t": "1"}, 2', '{"t": [{"a": 1}]}']
    rows = [(None, v.encode(), "table-events", 0, i, None, 0) for i, v in enumerate(values)]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    raw = spark.createDataFrame(rows, schema)
    assert sorted(r["offset"] for r in event_decode(raw).collect()) == [0, 1, 5]
    assert {r["offset"]: r["reason"] for r in message_rejects(raw).collect()} == dict.fromkeys([2, 3, 4], "not_json")


def _messages(spark, values):
    rows = [(None, v.encode(), "table-events", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")


WRITTEN = [
    ('{"t": 2.50}', "2.50"), ('{"t": 17.0}', "17.0"), ('{"t": 1e5, "text": "2.5"}', "1e5"), ('{"t": {"b": 1, "a": [2, 3]}}', '{"b":1,"a":[2,3]}'),
    ('{"t": "1", "t": "2"}', "2"), ('{"t": "2.50"}', "2.50"), ('{"t": true}', "true"), ('{"t": null}', None),
]


def test_values_keep_their_source_text(spark):
    texts, expected = zip(*WRITTEN)
    raw = _messages(spark, texts)
    assert [r["t"] for r in event_decode(raw).orderBy("offset").collect()] == list(expected)
    lines = spark.createDataFrame([("session_id=a/x.jsonl", i + 1, v) for i, v in enumerate(texts)], "path string, line_no bigint, line string")
    assert [r["t"] for r in transcript_scan(lines).orderBy("seq").collect()] == list(expected)
    enriched = _messages(spark, [v.replace('"t"', '"event_time"') for v in texts])
    assert [r["event_time"] for r in enriched_decode(enriched).orderBy("offset").collect()] == list(expected)


def test_what_follows_a_value_makes_it_no_json(spark):
    raw = _messages(spark, ["5] junk", '"a"] x', "[1]] x", "[1]", '"]"', "null", "5]}"])
    reasons = [r["reason"] for r in message_rejects(raw).orderBy("offset").collect()]
    assert reasons == ["not_json"] * 3 + ["not_object"] * 3 + ["not_json"]


def test_rolls_are_whole_numbers_as_written(spark):
    feed = _messages(spark, [f'{{"party_risk": "low", "roll_type": "none", "roll": {r}}}' for r in ("17", "17.0", "1e1", "null", '"17"', "-3")])
    found = {(r["field"], r["value"]): r["n"] for r in annotation_domain_audit(feed).where("field = 'roll'").collect()}
    assert found == {("roll", "17.0"): 1, ("roll", "1e1"): 1, ("roll", '"17"'): 1}
    assert [r["roll"] for r in enriched_decode(feed).orderBy("offset").collect()] == [17, None, None, None, 17, -3]


def test_a_new_checkpoint_keeps_earlier_events(spark, tmp_path):
    source, sink = str(tmp_path / "source"), str(tmp_path / "sink")
    spark.range(3).write.parquet(source)
    for run in ("first", "second"):
        stream = spark.readStream.schema("id bigint").parquet(source).writeStream.foreachBatch(publish_batches(sink))
        stream.option("checkpointLocation", str(tmp_path / run)).trigger(availableNow=True).start().awaitTermination()
    assert spark.read.parquet(sink).count() == 6
