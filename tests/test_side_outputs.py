"""What queries write beside their result: counts of outcomes and rejected transcript lines."""

import os

from pyspark.sql import functions as F

from questlog.plans import folder


def test_outcomes_are_counted_per_run(spark, data_root, scratch):
    out = os.path.join(scratch, "outcomes")
    log = folder.outcome_log(spark, os.path.join(data_root, "sf0.001"), out)
    counts = spark.read.json(out + "-counts").first().asDict()
    assert counts == {r["outcome"]: r["count"] for r in log.groupBy("outcome").count().collect()}
    assert sum(counts.values()) == folder.error_fallback(spark, os.path.join(data_root, "sf0.001")).count()


def test_outcomes_of_no_calls_are_zero(spark, data_root, scratch):
    for name in ("raw_messages", "model_calls"):
        table = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        table.limit(0).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    out = os.path.join(scratch, "outcomes")
    assert folder.outcome_log(spark, scratch, out).count() == 0
    assert spark.read.json(out + "-counts").first().asDict() == {"enriched": 0, "dropped": 0, "failed": 0}


def test_rejected_transcript_lines_are_written_with_their_place(spark, scratch):
    # Made-up transcript lines, two of them broken.
    path = "transcripts/session_id=s/a.jsonl"
    rows = [(path, 1, '{"t": "00:00:01", "text": "uno"}'), (path, 2, "[1]"), (path, 3, ""), (path, 4, '{"t": ')]
    spark.createDataFrame(rows, "path string, line_no long, line string").write.parquet(os.path.join(scratch, "transcript_lines.parquet"))
    rejects = os.path.join(scratch, "rejects")
    assert [r.line_no for r in folder.transcript_scan(spark, scratch, rejects).collect()] == [1]
    found = spark.read.json(rejects).orderBy(F.col("line_no")).select("path", "line_no", "line").collect()
    assert [tuple(r) for r in found] == [(path, 2, "[1]"), (path, 4, '{"t": ')]
