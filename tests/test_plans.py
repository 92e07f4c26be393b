"""Plan checks: Python runs only where a model, a recogniser or a reply is
handled, and served-table filters reach the Parquet scan."""

import os

from questlog.operators import dashboard
from questlog.plans import folder
from questlog.sources import serving

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_native_queries_have_no_python(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    for query in (folder.event_decode, folder.arrival_order, folder.risk_distribution, folder.events_over_time_by_risk,
                  folder.served_dedup, folder.out_of_order_events, folder.replay_schedule, folder.transcript_scan,
                  folder.raw_duplicate_sends, folder.model_cost_per_session):
        plan = _plan(query(spark, path))
        assert not any(node in plan for node in PYTHON_NODES), query.__name__


def test_model_queries_use_arrow_batches(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    assert "MapInPandas" in _plan(folder.model_enrich(spark, path))
    assert "ArrowEvalPython" in _plan(folder.reply_parse(spark, path))
    assert "BatchEvalPython" not in _plan(folder.reply_parse(spark, path))


def test_served_table_filters_are_pushed_down(spark, data_root, scratch):
    path = os.path.join(data_root, "sf0.001")
    served = folder.index_prepare(spark, path)
    serving.save_served_table(served, "served_pushdown", os.path.join(scratch, "served"))
    table = spark.table("served_pushdown")
    plan = _plan(dashboard.field_filter(table, {"party_risk": "high"}).select("partition", "offset"))
    assert "PushedFilters: [IsNotNull(party_risk), EqualTo(party_risk,high)]" in plan
    assert "ReadSchema: struct<partition:int,offset:bigint,party_risk:string>" in plan
