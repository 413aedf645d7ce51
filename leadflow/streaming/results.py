"""Apply robot answer files as they arrive, whatever micro-batches they arrive in.

The state keeps every open claim with the first answer line seen so far and the time when it
is due. Claims are dealt to a fixed number of slots that share a state and a timer, as calling Python
for each task by itself takes far longer than the work. Time is what the caller says it is: each run first gathers all lines that
have arrived, then moves the stream's clock to its ``now``. At this, answered claims give
their one result row, and claims open for longer than their lifetime expire. So no split of the lines into
micro-batches changes the result, and no task expires that a waiting line answers.

Output goes through Spark's own file sink, which records each micro-batch's files
once, also when a micro-batch is repeated after a crash.
"""

from __future__ import annotations

import uuid
from calendar import timegm
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructType

from leadflow.operators import queue, results
from leadflow.schemas import ANSWERS, I, L, S, TS, schema_of
from leadflow.session import stored
from leadflow.streaming.common import run_available, sink_output

# What moves a claim on: the claim itself, an answer line to it, or (without a task) the clock.
CLAIM_EVENTS = schema_of(("task_id", L), ("customer_id", L), ("unit_id", L), ("claimed_ms", L), ("clock_ms", L))
LINE_COLUMNS = ["row_idx", "file", "response_id", "status", "partner_no"]
NO_LINE = (None,) * len(LINE_COLUMNS)
CLAIM = schema_of(
    ("task_id", L), ("customer_id", L), ("unit_id", L), ("claimed_ms", L), ("row_idx", L), ("file", S), ("response_id", I), ("status", S), ("partner_no", S)
)
CLAIM_STATE = schema_of(("claims", ArrayType(CLAIM)))
SLOTS = 1024
"""Must stay the same for as long as a stream's checkpoint is used."""
SETTLED = schema_of(
    ("task_id", L), ("customer_id", L), ("unit_id", L), ("response_id", I), ("status", S), ("partner_no", S),
    ("answered", L), ("claimed_ms", L), ("settled_ms", L),
)
ARCHIVED: StructType = schema_of(*[(f.name, f.dataType) for f in ANSWERS.fields], ("batch", S), ("stamp", S))


def milliseconds(at: datetime) -> int:
    return timegm(at.timetuple()) * 1000 + at.microsecond // 1000


def column_ms(at: str) -> Column:
    """``milliseconds`` of a TIMESTAMP_NTZ column, whatever the session's time zone."""
    of_day = F.hour(at) * 3_600_000 + F.minute(at) * 60_000 + F.expr(f"EXTRACT(SECOND FROM {at})") * 1000
    return F.unix_date(F.to_date(at)).cast("long") * 86_400_000 + of_day.cast("long")


def wall_time(ms: str) -> Column:
    """A TIMESTAMP_NTZ of the milliseconds that ``milliseconds`` gives."""
    return F.expr(f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, {ms} / 1000.0)")


def _whole(value) -> int | None:
    return None if pd.isna(value) else int(value)


def _line_order(line: tuple) -> list:
    """Lines in the order of Spark's structs: nulls first."""
    return [(value is not None, value) for value in line]


def settle_claims(ttl_ms: int):
    """The state function of one slot's tasks; see the module's description."""

    def settle(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        clock = state.getCurrentWatermarkMs()
        kept = [tuple(claim) for claim in state.get[0]] if state.exists else []
        claims, lines = {claim[0]: claim[1:4] for claim in kept}, {claim[0]: claim[4:] for claim in kept if claim[4] is not None}
        if state.hasTimedOut:
            due = [task for task, claim in claims.items() if task in lines or claim[2] + ttl_ms < clock]
            rows = [(task, *claims[task][:2], *lines.get(task, NO_LINE)[2:], int(task in lines), claims[task][2], clock) for task in due]
            for task in due:
                del claims[task]
            yield pd.DataFrame(rows, columns=SETTLED.names, dtype=object).astype({"unit_id": "Int64", "customer_id": "Int64", "response_id": "Int32"})
        for frame in frames if not state.hasTimedOut else ():
            for event in frame.itertuples():
                if not pd.isna(event.claimed_ms):
                    claims[event.task_id] = (_whole(event.customer_id), _whole(event.unit_id), int(event.claimed_ms))
                elif not pd.isna(event.row_idx):
                    new = (int(event.row_idx), event.file, _whole(event.response_id), event.status, event.partner_no)
                    lines[event.task_id] = min(lines.get(event.task_id, new), new, key=_line_order)
        if not claims:  # only the clock, or lines for tasks that are not claimed or have been settled
            if state.exists:
                state.remove()
            return
        state.update(([(task, *claim, *lines.get(task, NO_LINE)) for task, claim in claims.items()],))
        state.setTimeoutTimestamp(max(clock + 1, min(0 if task in lines else claim[2] + ttl_ms for task, claim in claims.items())))

    return settle


def new_claims(spark: SparkSession, tasks: DataFrame, folder: str) -> DataFrame:
    """Claims that no earlier run has told the stream about."""
    claims = tasks.where(F.col("status") == "processing").select(F.col("id").alias("task_id"), "customer_id", "unit_id", column_ms("updated_at").alias("claimed_ms"))
    return claims.join(spark.read.schema(CLAIM_EVENTS).parquet(folder).select("task_id", "claimed_ms"), ["task_id", "claimed_ms"], "left_anti")


def apply_stream(
    spark: SparkSession,
    answers: DataFrame,
    manifests: DataFrame,
    tasks: DataFrame,
    out: str,
    now: datetime,
    ttl: timedelta = queue.DEFAULT_TTL,
) -> None:
    """Apply all ``answers`` that have arrived by ``now``, writing under ``out``.

    ``manifests`` and ``tasks`` are the tables as they are. ``now`` may not lie before
    that of an earlier run. A run repeated with the same ``now`` finishes what was interrupted, and
    keeps lines that are new for the next run.
    """
    folder = f"{out}/claims"

    def tell(rows: DataFrame) -> None:
        columns = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in CLAIM_EVENTS.fields]
        rows.select(*columns).write.parquet(f"{folder}/told={uuid.uuid4().hex}")

    tell(spark.createDataFrame([], CLAIM_EVENTS))  # the folder exists, also before the first claim
    last = spark.read.schema(CLAIM_EVENTS).parquet(folder).agg(F.max("clock_ms")).first()[0]
    if last is not None and last > milliseconds(now):
        raise ValueError(f"{now} lies before an earlier run of this stream")
    tell(new_claims(spark, tasks, folder))

    index = stored(results.manifest_index(manifests), "manifest-index")
    lines = results.correlate_to(answers, index).where("matched").select("task_id", *LINE_COLUMNS)
    told = spark.readStream.schema(CLAIM_EVENTS).parquet(folder)
    events = told.unionByName(lines, allowMissingColumns=True).withColumn("clock", F.timestamp_millis("clock_ms"))
    events = events.withColumn("slot", F.pmod(F.xxhash64("task_id"), F.lit(SLOTS)))
    # Pandas would round long ids in columns with nulls.
    exact = {"task_id": F.coalesce("task_id", F.lit(-1)), "customer_id": F.col("customer_id").cast("string"), "unit_id": F.col("unit_id").cast("string")}
    settled = events.withColumns(exact).withWatermark("clock", "0 seconds").groupBy("slot").applyInPandasWithState(
        settle_claims(int(ttl.total_seconds() * 1000)), SETTLED, CLAIM_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )

    def run() -> None:
        run_available(settled.writeStream.format("parquet").option("path", f"{out}/settled"), f"{out}/checkpoint")

    run()
    if last is None or last < milliseconds(now):
        tell(spark.createDataFrame([(milliseconds(now),)], "clock_ms long"))
        run()
    archived = answers.withColumn("batch", results.batch_of_file(F.col("file"))).withColumn("stamp", results.batch_stamp(F.col("batch")))
    run_available(archived.writeStream.format("parquet").partitionBy("stamp").option("path", f"{out}/archive"), f"{out}/archive-checkpoint")


def appended_output(spark: SparkSession, out: str) -> DataFrame:
    """The result row of every answered claim."""
    rows = sink_output(spark, f"{out}/settled", SETTLED).where("answered = 1")
    return rows.select("task_id", "customer_id", "unit_id", "response_id", "status", "partner_no", wall_time("settled_ms").alias("recorded_at"))


def released_output(spark: SparkSession, out: str) -> DataFrame:
    """Answered tasks, returned to the back of the queue."""
    return appended_output(spark, out).select("task_id", F.lit("pending").alias("status"), F.col("recorded_at").alias("updated_at"))


def expired_output(spark: SparkSession, out: str) -> DataFrame:
    """Tasks returned to the queue because nobody answered in time."""
    rows = sink_output(spark, f"{out}/settled", SETTLED).where("answered = 0")
    return rows.select("task_id", wall_time("claimed_ms").alias("old_updated_at"), F.lit("pending").alias("status"), wall_time("settled_ms").alias("updated_at"))


def archived_answers(spark: SparkSession, out: str) -> DataFrame:
    """All answer lines that have arrived, with batch and stamp."""
    return sink_output(spark, f"{out}/archive", ARCHIVED)
