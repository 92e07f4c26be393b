"""Continuous enrichment of the raw event topic.

``stream_context_state`` carries each session's last ``n`` kept sentences in
Spark's state store, checkpointed with the source offsets, so a stream split
into any micro-batches, and restarted between any two of them, gives the same
annotations as one batch run of ``model_enrich``. Inside a micro-batch a
session's rows wait in a file, and are folded in order of arrival, a slice at a time. State is per session
(null sessions share one) and at most ``n`` entries; an optional idle timeout
drops the state of sessions that stopped.

``stream_enrich`` adds the chatter filter and the enriched projection and
publishes JSON topic rows; undecodable messages go to a rejects sink of their own.
"""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType

from questlog.functions.timecodes import utc_iso_micros
from questlog.models import Model
from questlog.operators.enrich import FOLD_FIELDS, _fold_run, _fold_schema
from questlog.schemas import ENRICHED_FIELDS
from questlog.session import ship_package
from questlog.sources.publish import enriched_rows
from questlog.sources.topic import event_decode, message_rejects
from questlog.tasks import TABLETOP, Task

_STATE = StructType([StructField("context", StringType()), StructField("rows", LongType())])
#: Rows of a session that are Python objects at one time.
_SLICE = 2000


def arrival_slices(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A session's rows by arrival, a slice at a time. They wait in a mapped file of the
    task's own; memory holds only their places, so a session may outgrow it."""
    places, ends = [], [0]
    with tempfile.NamedTemporaryFile(prefix="questlog-session-") as file:
        with pa.OSFile(file.name, "wb") as out:
            for chunk in chunks:
                table = pa.Table.from_pandas(chunk, preserve_index=False)
                with pa.ipc.new_stream(out, table.schema) as stream:
                    stream.write_table(table)
                places.append((chunk["offset"].to_numpy(copy=True), chunk["partition"].to_numpy(copy=True)))
                ends.append(ends[-1] + len(chunk))
        # The map outlives the file's name, which goes now.
        mapped = pa.memory_map(file.name)
    held = [pa.ipc.open_stream(mapped).read_all() for _ in places]
    order = np.lexsort([np.concatenate(column) for column in zip(*places)])
    del places
    for start in range(0, len(order), _SLICE):
        rows = order[start : start + _SLICE]
        chunk_of = np.searchsorted(ends, rows, side="right") - 1
        parts = [held[i].take(rows[chunk_of == i] - ends[i]) for i in np.unique(chunk_of)]
        found = pa.concat_tables(parts, promote_options="permissive").to_pandas()
        yield found.iloc[np.argsort(np.argsort(chunk_of, kind="stable"))].reset_index(drop=True)


def stream_context_state(
    events: DataFrame,
    model: Model,
    task: Task = TABLETOP,
    *,
    n: int = 5,
    session: str = "session_id",
    carry: tuple = ("timestamp", "t", "text", "campaign"),
    idle_timeout: str | None = None,
) -> DataFrame:
    """Annotate a stream of decoded events with the kept-context fold.

    ``events`` needs ``session``, ``partition``, ``offset``, ``t`` and ``text``. The
    output has the fold columns of ``model_enrich`` plus ``carry`` columns.
    ``idle_timeout`` (for example ``"6 hours"``) drops a session's state after that
    long without events; it needs a processing-time trigger, since timeouts are
    checked in every micro-batch: an ``availableNow`` run would not end, and
    ``processAllAvailable`` never sees an idle stream.
    """
    ship_package(events.sparkSession)
    keys = [session, "partition", "offset"]
    names = list(dict.fromkeys([*keys, *carry]))
    base = events.select(*names, *[c for c in ("t", "text") if c not in names])
    carry_schema = StructType([base.schema[c] for c in names])
    schema = _fold_schema(carry_schema)
    timeout = GroupStateTimeout.ProcessingTimeTimeout if idle_timeout else GroupStateTimeout.NoTimeout
    timeout_ms = _duration_ms(idle_timeout) if idle_timeout else None

    def fold(key, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        recent = json.loads(state.get[0]) if state.exists else []
        seen = state.get[1] if state.exists else 0
        for batch in arrival_slices(chunks):
            verdicts = [None] * len(batch)
            rows, recent = _fold_run(model, task, n, recent, batch["t"].tolist(), batch["text"].tolist(), verdicts)
            seen += len(batch)
            out = pd.DataFrame(rows, columns=FOLD_FIELDS)
            for name in names:
                out[name] = batch[name].values
            out["roll"] = out["roll"].astype("Int32")
            out["kept"] = out["kept"].astype("boolean")
            yield out[names + FOLD_FIELDS]
        state.update((json.dumps(recent, ensure_ascii=False), seen))
        if timeout_ms:
            state.setTimeoutDuration(timeout_ms)

    return base.groupBy(session).applyInPandasWithState(fold, schema, _STATE, "append", timeout)


def _duration_ms(text: str) -> int:
    from questlog.functions.timecodes import interval_micros

    return interval_micros(text) // 1000


def enriched_from_fold(annotated: DataFrame) -> DataFrame:
    """Kept fold rows as enriched records, stamped with the message timestamp."""
    kept = annotated.filter(F.col("kept"))
    return kept.select(
        "partition",
        "offset",
        F.col("t").alias("event_time"),
        "session_id",
        "campaign",
        F.coalesce(F.col("text"), F.lit("")).alias("raw_text"),
        "character",
        "action",
        "roll",
        "roll_type",
        "party_risk",
        "dm_hint",
        utc_iso_micros(F.col("timestamp")).alias("ingest_ts"),
    )


def publish_batches(sink: str | None, kafka: dict | None = None):
    """A ``foreachBatch`` writer of topic rows that skips empty micro-batches.

    The batch is persisted and counted first, so the model fold upstream runs once
    per batch however many actions follow. With files, each batch goes to its own
    ``query=<id>/batch=<id>`` folder, so a batch retried after a failure replaces only
    what it wrote itself, and a query with a new checkpoint, which counts batches
    from 0 again, leaves earlier events alone; with Kafka the rows are produced to the topic.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.count() == 0:
                return
            if kafka is not None:
                batch.select("key", "value").write.format("kafka").options(**kafka).save()
            else:
                query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
                batch.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/query={query}/batch={batch_id}")
        finally:
            batch.unpersist()

    return write


def stream_enrich(
    raw_stream: DataFrame,
    model: Model,
    sink: str | None,
    checkpoint: str,
    rejects: str,
    *,
    task: Task = TABLETOP,
    n: int = 5,
    trigger: dict | None = None,
    kafka: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the enrichment stream and its rejects stream.

    The enrichment query decodes raw topic rows, folds them with kept context,
    drops chatter, projects the 11-field record and publishes JSON topic rows
    keyed by session (``publish_batches``): an empty or all-chatter micro-batch
    writes nothing. Undecodable messages are appended to ``rejects`` by a second
    query with its own checkpoint, so neither stops the other. Read a file sink
    with ``spark.read.parquet(sink)``.
    """
    decoded = event_decode(raw_stream)
    annotated = stream_context_state(decoded, model, task, n=n)
    rows = enriched_rows(enriched_from_fold(annotated))
    main = (
        rows.writeStream.foreachBatch(publish_batches(sink, kafka))
        .option("checkpointLocation", checkpoint.rstrip("/") + "/enriched")
        .trigger(**(trigger or {"processingTime": "0 seconds"}))
        .start()
    )
    bad = (
        message_rejects(raw_stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint.rstrip("/") + "/rejects")
        .trigger(**(trigger or {"processingTime": "0 seconds"}))
        .outputMode("append")
        .start(rejects)
    )
    return main, bad


def annotate_stream(
    raw_stream: DataFrame, model: Model, sink: str, checkpoint: str, *, task: Task = TABLETOP, n: int = 5, trigger: dict | None = None
) -> StreamingQuery:
    """Start a stream that appends every fold row (kept or not) to a Parquet table."""
    annotated = stream_context_state(event_decode(raw_stream), model, task, n=n)
    out = annotated.drop("reply")
    return (
        out.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "0 seconds"}))
        .outputMode("append")
        .start(sink)
    )


ENRICHED_OUT = ["partition", "offset", *ENRICHED_FIELDS]
