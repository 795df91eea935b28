"""Monitor running jobs through their ledger events, which may be duplicated, late or out of order."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from postlake.functions.times import MICROS_PER_MINUTE, add_micros
from postlake.ledger.events import TASK_KINDS, filter_valid_events
from postlake.operators.ordered import with_running_aggregates
from postlake.schemas import (
    COMPLETED,
    TABLE_SCHEMAS,
    TASK_KEY,
    COUNT_TO_TOTAL_COLUMN,
    Fields,
    to_ddl,
)
from postlake.storage.stored_table import StoredTable
from postlake.storage.workspace import scratch_scope, stage
from postlake.streaming.base import StreamingJob, deduplicate_within_batches

# The contribution of a task's latest finish event to each job metric.
_METRIC_EXPRESSIONS = {
    "finished_tasks": "1L",
    "failed_tasks": f"if(status = '{COMPLETED}', 0L, 1L)",
    **{
        total: f"if(status = '{COMPLETED}', {count}, 0L)"
        for count, total in COUNT_TO_TOTAL_COLUMN.items()
    },
}
_FINISH_FIELDS = dict.fromkeys(["seq", *_METRIC_EXPRESSIONS], "bigint")
_PROGRESS_FIELDS = {"job_id": "string"} | dict.fromkeys(_METRIC_EXPRESSIONS, "bigint")


def _event_fields(*names: str) -> Fields:
    return {
        name: TABLE_SCHEMAS["ledger_events"][name]
        for name in ["seq", *TASK_KEY, *names]
    }


def _open_job_keyed_table(
    spark: SparkSession, path: str, fields: Fields, key: list[str]
) -> StoredTable:
    return StoredTable(spark, path, fields, key, find_by=["job_id"])


class JobProgressMonitor(StreamingJob):
    """Maintains running totals and an error flag per job.

    Only a task's latest finish event counts. Spark's state store holds it as six numbers per task, and a later
    event emits only the delta. The table sums the deltas, so a batch never reads previously stored rows, and
    a job's tasks never have to be shuffled to a single partition.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.progress = StoredTable(
            spark, f"{root}/job_progress", _PROGRESS_FIELDS, ["job_id"], merge=_add_up
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        metric_exprs = (
            f"{expr} AS {metric}" for metric, expr in _METRIC_EXPRESSIONS.items()
        )
        finishes_df = deduplicate_within_batches(
            filter_valid_events(stream_df, "task_finish").selectExpr(
                *TASK_KEY, "seq", *metric_exprs
            ),
            TASK_KEY,
            "seq",
        )
        deltas_df = finishes_df.groupBy(*TASK_KEY).applyInPandasWithState(
            _compute_progress_delta,
            to_ddl(_PROGRESS_FIELDS),
            to_ddl(_FINISH_FIELDS),
            "update",
            GroupStateTimeout.NoTimeout,
        )
        return deltas_df.writeStream.outputMode("update").foreachBatch(self.take_batch)

    def take_batch(self, differences: DataFrame, batch_id: int) -> None:
        if self.progress.has_batch(batch_id):
            # Evaluate the replayed batch anyway, since the state store only advances when the batch is computed.
            differences.write.format("noop").mode("append").save()
        else:
            self.progress.upsert(_add_up(differences), batch_id)

    def result(self) -> DataFrame:
        metric_exprs = [
            "finished_tasks",
            "failed_tasks",
            "failed_tasks > 0 AS had_errors",
            *COUNT_TO_TOTAL_COLUMN.values(),
        ]
        return self.progress.read().selectExpr("job_id", *metric_exprs)


def _compute_progress_delta(
    task: tuple[str, ...], chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    seq, *metrics = max(
        tuple(row) for chunk in chunks for row in chunk.to_numpy()[:, len(TASK_KEY) :]
    )
    if state.exists and seq <= state.get[0]:
        return
    delta = np.subtract(metrics, state.get[1:] if state.exists else 0)
    state.update((seq, *metrics))
    yield pd.DataFrame([(task[0], *delta)], columns=list(_PROGRESS_FIELDS))


def _add_up(differences: DataFrame) -> DataFrame:
    return differences.groupBy("job_id").agg(
        *(F.sum(metric).alias(metric) for metric in _METRIC_EXPRESSIONS)
    )


class TaskTimeoutMonitor(StreamingJob):
    """Maintains an alert for each task start that is not followed by a finish event by its deadline.

    The clock is the maximum ``event_at`` seen, not wall-clock time. Finish events are persisted, and each batch
    re-evaluates only the tasks it contains, so a late-arriving finish withdraws its alert. Only newly raised or
    withdrawn alerts are written; whether an alert is overdue is determined from the clock at read time.
    """

    ALERT_FIELDS = _event_fields() | {
        "started_at": "timestamp",
        "deadline": "timestamp",
    }

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        timeout_micros: int = 5 * MICROS_PER_MINUTE,
    ):
        super().__init__(spark, root)
        self.timeout_micros = timeout_micros
        event_key = [*TASK_KEY, "seq"]
        self.finishes = _open_job_keyed_table(
            spark, f"{root}/finishes", _event_fields("kind", "event_at"), event_key
        )
        self.clock = StoredTable(
            spark, f"{root}/clock", {"micros": "bigint"}, ["micros"]
        )
        self.alerts = _open_job_keyed_table(
            spark,
            f"{root}/alerts",
            self.ALERT_FIELDS | {"withdrawn": "boolean"},
            event_key,
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.select(*self.finishes.fields).writeStream.foreachBatch(
            self.take_batch
        )

    @scratch_scope()
    def take_batch(self, events_df: DataFrame, batch_id: int) -> None:
        task_events_df = stage(
            events_df.where(F.col("kind").isin(*TASK_KINDS))
            .dropna(subset=TASK_KEY)
            .distinct()
        )
        self.finishes.upsert(task_events_df.where("kind = 'task_finish'"), batch_id)
        event_times_df = events_df.selectExpr(
            "unix_micros(event_at) AS micros"
        ).unionByName(self.clock.read())
        self.clock.replace(event_times_df.agg(F.max("micros").alias("micros")))

        task_keys_df = task_events_df.select(*TASK_KEY).distinct()
        new_starts_df = task_events_df.where("kind = 'task_start'").selectExpr(
            "seq", *TASK_KEY, "event_at AS started_at"
        )
        open_alerts_df = (
            self.alerts.matching(task_keys_df)
            .where("withdrawn IS NOT TRUE")
            .withColumn("raised", F.lit(True))
        )
        grouped_starts = new_starts_df.unionByName(
            open_alerts_df, allowMissingColumns=True
        ).groupBy(*new_starts_df.columns)
        evaluated_df = self._judge(
            grouped_starts.agg(F.expr("count(raised) > 0 AS raised")),
            self.finishes.matching(task_keys_df),
        )
        self.alerts.upsert(
            evaluated_df.where("raised = met").withColumnRenamed("met", "withdrawn"),
            batch_id,
        )

    def _judge(self, starts_df: DataFrame, finishes_df: DataFrame) -> DataFrame:
        """Flag each start as ``met`` if the earliest finish time among its task's later events is within the deadline."""
        timeline_df = with_running_aggregates(
            starts_df.unionByName(finishes_df, allowMissingColumns=True),
            TASK_KEY,
            ["seq"],
            after={"finished_at": (F.min, F.col("event_at"))},
            block=F.expr("seq >> 16"),
        )
        deadlines_df = timeline_df.dropna(subset="started_at").withColumn(
            "deadline", add_micros("started_at", self.timeout_micros)
        )
        return deadlines_df.withColumn(
            "met", F.expr("(finished_at <= deadline) IS TRUE")
        )

    def result(self) -> DataFrame:
        max_event_micros = self.clock.read().agg(F.max("micros")).first()[0]
        overdue_df = self.alerts.read().where(
            F.unix_micros("deadline") < F.lit(max_event_micros)
        )
        return overdue_df.where("withdrawn IS NOT TRUE").drop("withdrawn")
