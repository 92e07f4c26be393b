"""The model fold: one model call per event, with the session's recent context.

With ``context="kept"`` an event's context is the last ``n`` sentences the model
*kept* before it, so each prompt depends on earlier verdicts: a sequential fold
per session. Rows are hash-partitioned by session and sorted by arrival inside
each partition; ``mapInPandas`` then streams them through Arrow batches, carrying
only the current session's last ``n`` kept entries. Memory stays at one batch
however long a session is, and sessions run in parallel across tasks.

With ``context="seen"`` the context is the previous ``n`` sentences whatever
their verdicts, computed by ``recent_entries`` up front; every call is then
independent and rows are spread evenly over tasks, which is the choice for very
long sessions when the strict kept-context rule is not needed.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from questlog.models import Model
from questlog.operators.ordering import recent_entries, running_count
from questlog.operators.replies import parse_reply
from questlog.schemas import ANNOTATION, CONTEXT
from questlog.session import ship_package
from questlog.tasks import TABLETOP, Task

FOLD_FIELDS = ["context", "reply", *[f.name for f in ANNOTATION.fields]]
_NOT_ASKED = {f.name: None for f in ANNOTATION.fields}


def _call(model: Model, task: Task, context: list[dict], text: str) -> tuple[str | None, dict]:
    request = {
        "system": task.instructions,
        "user": task.user_message(context, text),
        "text": text,
        "context": list(context),
    }
    reply = None
    try:
        reply = model(request)
        parsed = parse_reply(reply, task)
    except Exception as failure:
        message = f"{type(failure).__name__}: {failure}" if str(failure) else type(failure).__name__
        return None, {"error": message, "kept": True, **task.fallback_annotation(text)}
    if parsed["error"] is not None:
        return reply, {"error": parsed["error"], "kept": True, **task.fallback_annotation(text)}
    return reply, parsed


def _fold_schema(carry: StructType) -> StructType:
    return StructType(
        list(carry.fields)
        + [StructField("context", CONTEXT), StructField("reply", StringType())]
        + list(ANNOTATION.fields)
    )


def _fold_run(
    model: Model, task: Task, n: int, recent: list, ts: list, texts: list, verdicts: list
) -> tuple[list, list]:
    """Fold one run of consecutive rows of a session, starting from ``recent``.

    Rows with a verdict are not asked about; they only take part in the context.
    """
    recent = deque(recent, maxlen=n)
    rows = []
    for t, text, verdict in zip(ts, texts, verdicts):
        t = t if isinstance(t, str) else None
        text = text if isinstance(text, str) else ""
        if verdict is None:
            context = list(recent)
            reply, result = _call(model, task, context, text)
        else:
            context, reply, result = None, None, {**_NOT_ASKED, "kept": bool(verdict)}
        rows.append({"context": context, "reply": reply, **result})
        if result["kept"]:
            recent.append({"t": t, "text": text})
    return rows, list(recent)


def _or_none(value):
    return None if value is None or (isinstance(value, float) and pd.isna(value)) else value


def _make_fold(
    model: Model, task: Task, n: int, session: str, carry_names: list[str], concurrency: int, verdict: str | None
):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from concurrent.futures import ThreadPoolExecutor

        marker = object()
        carried_key, carried = marker, []
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for batch in batches:
                keys = [_or_none(k) for k in batch[session].tolist()]
                ts, texts = batch["t"].tolist(), batch["text"].tolist()
                verdicts = [_or_none(v) for v in batch[verdict].tolist()] if verdict else [None] * len(keys)
                # Runs of consecutive rows of one session; only the first run can
                # continue the session that ended the previous batch.
                bounds = [i for i in range(1, len(keys)) if keys[i] != keys[i - 1]]
                starts, ends = [0, *bounds], [*bounds, len(keys)]
                futures = []
                for start, end in zip(starts, ends):
                    initial = carried if (start == 0 and carried_key is not marker and keys[0] == carried_key) else []
                    rows_of_run = (ts[start:end], texts[start:end], verdicts[start:end])
                    futures.append(pool.submit(_fold_run, model, task, n, initial, *rows_of_run))
                rows = []
                for future in futures:
                    run_rows, last_context = future.result()
                    rows.extend(run_rows)
                if keys:
                    carried_key, carried = keys[-1], last_context
                out = pd.DataFrame(rows, columns=FOLD_FIELDS)
                for name in carry_names:
                    out[name] = batch[name].values
                out["roll"] = out["roll"].astype("Int32")
                out["kept"] = out["kept"].astype("boolean")
                yield out[carry_names + FOLD_FIELDS]

    return fold


def model_enrich(
    events: DataFrame,
    model: Model,
    task: Task = TABLETOP,
    *,
    context: str = "kept",
    n: int = 5,
    session: str = "session_id",
    order: Sequence[str] = ("partition", "offset"),
    carry: Sequence[str] = (),
    partitions: int | None = None,
    concurrency: int = 8,
    verdict: str | None = None,
) -> DataFrame:
    """Annotate every event with exactly one model call.

    ``events`` needs ``session``, the ``order`` columns, ``t`` and ``text``. The
    result has those keys plus ``carry`` columns, ``context`` (the entries sent),
    ``reply`` (raw reply text, null when the call raised), ``error`` (non-null
    exactly when the call or its reply failed, in which case the fallback fields are
    used), ``kept`` and the six annotation fields. The last order column must be
    an integer that is unique within the session and the other order columns.

    ``partitions`` is the number of tasks that call the model (default: the
    larger of the shuffle partitions and the default parallelism). It is fixed
    explicitly because adaptive execution would otherwise merge the small input
    into a few partitions and serialise the calls. ``concurrency`` is the number
    of calls a task keeps in flight: with kept context, different sessions in
    one task are folded concurrently while each session stays strictly serial;
    with seen context, any rows may be in flight together.

    ``verdict`` names a boolean column of verdicts that are known already, for kept
    context only. Where it is not null the model is not called: the row counts as
    kept or dropped for later contexts and comes back with that ``kept`` and nulls
    for ``context``, ``reply`` and the annotation.
    """
    ship_package(events.sparkSession)
    keys = [session, *order]
    names = list(dict.fromkeys([*keys, *carry, *([verdict] if verdict else [])]))
    spark = events.sparkSession
    partitions = partitions or max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism
    )
    if context == "seen":
        if verdict is not None:
            raise ValueError("known verdicts matter only to kept context")
        return _enrich_seen(events, model, task, n, session, list(order), names, partitions, concurrency)
    if context != "kept":
        raise ValueError("context must be 'kept' or 'seen'")
    base = events.select(*names, *[c for c in ("t", "text") if c not in names])
    carry_schema = StructType([base.schema[c] for c in names])
    parted = base.repartition(partitions, session).sortWithinPartitions(
        *[F.col(c).asc_nulls_first() for c in keys]
    )
    return parted.mapInPandas(_make_fold(model, task, n, session, names, concurrency, verdict), _fold_schema(carry_schema))


def _enrich_seen(events, model, task, n, session, order, names, partitions, concurrency) -> DataFrame:
    base = events.select(*names, *[c for c in ("t", "text") if c not in names])
    ranked = running_count(base, session, order[:-1], order[-1], "_pos")
    with_context = recent_entries(ranked, [session], "_pos", F.struct("t", "text"), n, "context")
    carry_schema = StructType([base.schema[c] for c in names])
    schema = _fold_schema(carry_schema)

    def call_one(args):
        ctx, text = args
        entries = [
            {"t": e["t"] if isinstance(e["t"], str) else None, "text": e["text"]}
            for e in (list(ctx) if ctx is not None else [])
        ]
        text = text if isinstance(text, str) else ""
        reply, result = _call(model, task, entries, text)
        return {"context": entries, "reply": reply, **result}

    def call_each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for batch in batches:
                rows = list(pool.map(call_one, zip(batch["context"], batch["text"])))
                out = pd.DataFrame(rows, columns=FOLD_FIELDS)
                for name in names:
                    out[name] = batch[name].values
                out["roll"] = out["roll"].astype("Int32")
                out["kept"] = out["kept"].astype("boolean")
                yield out[names + FOLD_FIELDS]

    spread = with_context.select(*names, *[c for c in ("t", "text") if c not in names], "context").repartition(partitions)
    return spread.mapInPandas(call_each, schema)
