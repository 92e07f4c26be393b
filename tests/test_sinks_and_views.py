import os

from pyspark.sql import Observation
from pyspark.sql import functions as F

from questlog.operators import replies
from questlog.schemas import SERVED_COLUMNS
from questlog.sources import publish, serving
from questlog.plans import folder


def test_outcome_log_counts_every_call(spark, data_root):
    path = os.path.join(data_root, "odd")
    observation = Observation("outcomes")
    annotated = replies.error_fallback(replies.reply_parse(folder._calls(spark, path)), folder._decoded(spark, path))
    rows = replies.outcome_log(annotated, observation).collect()
    counts = observation.get
    assert counts["enriched"] + counts["dropped"] + counts["failed"] == len(rows)
    assert counts["enriched"] == sum(r.outcome == "enriched" for r in rows)


def test_empty_publish_writes_nothing(spark, scratch):
    sink = os.path.join(scratch, "enriched")
    # Made-up enriched record, filtered away so the batch is empty.
    row = spark.createDataFrame(
        [(0, 1, "00:00:01", "s", "c", "testo", "", "azione", None, "other", "low", "", "2026-03-02T10:00:00.000000Z")],
        "partition int, offset long, event_time string, session_id string, campaign string, raw_text string, "
        "character string, action string, roll int, roll_type string, party_risk string, dm_hint string, ingest_ts string",
    )
    publish.enriched_publish(row.filter(F.lit(False)), sink)
    assert not os.path.exists(sink)
    publish.enriched_publish(row, sink)
    back = spark.read.parquet(sink).collect()
    assert len(back) == 1 and back[0].key == b"s" and b'"roll":null' in back[0].value


def test_wildcard_view_unions_matching_tables(spark, data_root, scratch):
    served = folder.index_prepare(spark, os.path.join(data_root, "sf0.001"))
    serving.save_served_table(served, "view_part_a", os.path.join(scratch, "a"))
    serving.save_served_table(served.drop("dm_hint"), "view_part_b", os.path.join(scratch, "b"))
    serving.save_served_table(served, "elsewhere_c", os.path.join(scratch, "c"))
    view = serving.wildcard_view(spark, "view_part_*", "all_view_parts")
    assert view.columns == SERVED_COLUMNS
    assert view.count() == 2 * served.count()
    assert spark.sql("SELECT count(*) FROM all_view_parts WHERE dm_hint IS NULL").first()[0] >= served.count()
    empty = serving.wildcard_view(spark, "nothing_*", "no_view_parts")
    assert empty.count() == 0 and empty.columns == SERVED_COLUMNS
