"""Indexing the enriched topic into the served table, and the live dashboard.

The indexing stream reads the enriched topic from the earliest offset, decodes
each document, derives its ingest instant and date, and appends it to a Parquet
table partitioned by ``ingest_date`` (null dates get their own partition). The
file sink commits each micro-batch exactly once through the checkpoint, and the
table gives documents no id of their own, so a republished event is stored
twice. Undecodable documents go to a rejects table and do not stop the stream.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from questlog.operators.dashboard import SERVED_OUT, events_over_time_by_risk, index_prepare
from questlog.sources.topic import enriched_decode, message_rejects


# The console shows 20 shortened rows of a batch unless told otherwise.
WHOLE_BATCH = {"numRows": str(2**31 - 32), "truncate": "false"}


#: Earlier refreshes of a panel stay this long for those who are reading them.
KEPT_REFRESHES = 12


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"processingTime": "0 seconds"}))


def served_stream(enriched_stream: DataFrame) -> DataFrame:
    """Served documents of a stream of enriched topic rows."""
    return index_prepare(enriched_decode(enriched_stream)).select(*SERVED_OUT)


def rejected_documents(enriched_stream: DataFrame) -> DataFrame:
    """Enriched topic rows that are not one JSON object, with the reason."""
    return message_rejects(enriched_stream)


def indexing_job(
    enriched_stream: DataFrame,
    table: str,
    checkpoint: str,
    rejects: str,
    *,
    echo: bool = False,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Start the indexing stream (and its rejects stream, and an optional console echo)."""
    served = served_stream(enriched_stream)
    queries = [
        _trigger(
            served.writeStream.format("parquet")
            .option("checkpointLocation", checkpoint.rstrip("/") + "/served")
            .partitionBy("ingest_date")
            .outputMode("append"),
            trigger,
        ).start(table)
    ]
    queries.append(
        _trigger(
            rejected_documents(enriched_stream)
            .writeStream.format("parquet")
            .option("checkpointLocation", checkpoint.rstrip("/") + "/rejects")
            .outputMode("append"),
            trigger,
        ).start(rejects)
    )
    if echo:
        queries.append(
            _trigger(
                served.writeStream.format("console")
                .options(**WHOLE_BATCH)
                .option("checkpointLocation", checkpoint.rstrip("/") + "/echo")
                .outputMode("append"),
                trigger,
            ).start()
        )
    return queries


def serving_sink(served: DataFrame, table: str, checkpoint: str, *, echo: bool = False, trigger: dict | None = None) -> list[StreamingQuery]:
    """Append a stream of served documents to a table partitioned by ``ingest_date``."""
    queries = [
        _trigger(
            served.writeStream.format("parquet")
            .option("checkpointLocation", checkpoint.rstrip("/") + "/served")
            .partitionBy("ingest_date")
            .outputMode("append"),
            trigger,
        ).start(table)
    ]
    if echo:
        queries.append(
            _trigger(
                served.writeStream.format("console")
                .options(**WHOLE_BATCH)
                .option("checkpointLocation", checkpoint.rstrip("/") + "/echo")
                .outputMode("append"),
                trigger,
            ).start()
        )
    return queries


def live_dashboard(
    enriched_stream: DataFrame,
    panel: str,
    checkpoint: str,
    *,
    interval: str = "1 hour",
    by: tuple[str, ...] = ("party_risk",),
    refresh: str = "5 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the risk-by-time panel current: counts per ingest-time bucket and
    ``party_risk`` (or the columns ``by``), refreshed every ``refresh``.

    The counts are a streaming aggregate whose state is checkpointed, so a
    restart continues them; every refresh writes the
    complete counts so far, which never drop, as a new ``refresh=<time>`` folder
    (``read_panel`` reads the latest), and removes its own of a minute ago. Panels for the bucket totals, the
    risk split and the document count sum its rows.
    """
    counts = events_over_time_by_risk(served_stream(enriched_stream), interval, by)
    written: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Times order the refreshes of all queries, also of one with a new checkpoint.
        written.append(f"{panel.rstrip('/')}/refresh={time.time_ns()}")
        batch.write.parquet(written[-1])
        if len(written) > KEPT_REFRESHES:
            context = batch.sparkSession.sparkContext
            old = context._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            old.getFileSystem(context._jsc.hadoopConfiguration()).delete(old, True)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(**(trigger or {"processingTime": refresh}))
    )
    return writer.start()


def read_panel(spark, panel: str) -> DataFrame:
    """The latest refresh of a panel written by ``live_dashboard``."""
    refreshes = spark.read.parquet(panel)
    latest = refreshes.agg(F.max("refresh")).first()[0]
    return refreshes.filter(F.col("refresh") == latest).drop("refresh")
