"""Streaming jobs over the change feed, which contains duplicate and out-of-order events.

Changes can arrive arbitrarily late, so a watermark could never evict the deduplication state. That state
is therefore kept in a Parquet table instead of on the executors. The table is partitioned by commit day,
and each batch reads only the relevant partitions.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casemart.functions.dates import to_calendar_date
from casemart.functions.numbers import wide
from casemart.operators.changes import ObservationTable, is_delete
from casemart.sources import filesystem
from casemart.sources.lake import Lake, read_observations
from casemart.sources.literals import create_empty_df
from casemart.sources.numbered import NumberedTable
from casemart.streaming.runner import DEFAULT_TRIGGER, Pace
from casemart.workspace import lookup_table, materialize, resolve_output_folder

_WINDOWS_SCHEMA = "window_start timestamp_ntz, who_region string, changes bigint, deletes bigint, late bigint, max_delay_days int"
_ALERTS_SCHEMA = "uuid bigint, insert_id bigint, correction_id bigint, change_kind string, confirmed_change bigint"
# Approximate maximum rows per salt bucket for one (uuid, day), on each side of the insert/correction join.
_TILE_SIDE = 512


def stream_change_upsert(
    spark: SparkSession,
    data_dir: str,
    rewrite_share: float = 0.1,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Merge the change feed into a stored copy of the observations and return the updated table.

    Each batch is visible immediately. The table is compacted when the changes reach ``rewrite_share`` of its size.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    table = ObservationTable(spark, f"{out_dir}/observations")
    table.create(read_observations(spark, data_dir))

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        table.apply(changes, batch_id)
        table.compact(rewrite_share)

    pace.run(_read_change_stream(spark, data_dir, pace), process_batch, out_dir)
    return table.read()


def stream_late_report_windows(
    spark: SparkSession,
    data_dir: str,
    window: str = "6 hours",
    late_after_days: int = 3,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Count changes, deletes and late changes per commit-time window and region."""
    out_dir = resolve_output_folder(spark, out_dir)
    change_stream = _read_change_stream(spark, data_dir, pace).select(
        "change_id", "changed_at", "change_kind", "report_date", "who_region"
    )
    dedup_store = _ChangeDedupStore(
        spark, f"{out_dir}/seen_changes", change_stream.schema
    )
    table = NumberedTable(spark, f"{out_dir}/change_windows", _WINDOWS_SCHEMA)
    delay_days = F.datediff(
        to_calendar_date("changed_at"), to_calendar_date("report_date")
    )

    def aggregate_windows(counts: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("changes", "deletes", "late")]
        return counts.groupBy("window_start", "who_region").agg(
            *sums, F.max("max_delay_days").alias("max_delay_days")
        )

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        new_changes, _ = dedup_store.remember(changes, batch_id)
        increments = new_changes.select(
            F.window("changed_at", window)["start"].alias("window_start"),
            "who_region",
            F.lit(1).alias("changes"),
            is_delete().cast("int").alias("deletes"),
            F.when(delay_days > late_after_days, 1).otherwise(0).alias("late"),
            delay_days.alias("max_delay_days"),
        )
        table.fold(batch_id, aggregate_windows)
        table.write(batch_id, aggregate_windows(increments))

    pace.run(change_stream, process_batch, out_dir)
    return aggregate_windows(table.read_all())


def stream_quick_corrections(
    spark: SparkSession,
    data_dir: str,
    within_hours: int = 48,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Emit an alert for each update or delete at most ``within_hours`` after a report's insert; return all alerts.

    A pair is emitted in the first batch by which both events have arrived, regardless of arrival order.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    change_stream = _read_change_stream(spark, data_dir, pace).select(
        "change_id", "changed_at", "change_kind", "uuid", "confirmed"
    )
    dedup_store = _ChangeDedupStore(
        spark, f"{out_dir}/seen_changes", change_stream.schema
    )
    alerts = NumberedTable(spark, f"{out_dir}/quick_corrections", _ALERTS_SCHEMA)

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        new_changes, prior_changes = dedup_store.remember(
            changes, batch_id, days_around=math.ceil(within_hours / 24)
        )
        related_changes = prior_changes.join(
            new_changes, "uuid", "left_semi"
        ).withColumn("is_new", F.lit(False))
        events = materialize(
            new_changes.withColumn("is_new", F.lit(True)).unionByName(related_changes)
        )
        alerts.write(batch_id, join_quick_corrections(events, within_hours))

    pace.run(change_stream, process_batch, out_dir)
    return alerts.read_all()


def join_quick_corrections(events: DataFrame, within_hours: int) -> DataFrame:
    """Join inserts to corrections made at most ``within_hours`` later, where either side has ``is_new`` set.

    The commit day is part of the join key, which limits comparisons to the next few days. Skewed (uuid, day) keys
    are salted on a 2D grid: each insert is replicated across one grid row and each correction across one column.
    """
    deadline = F.col("changed_at") + F.make_dt_interval(hours=F.lit(within_hours))
    inserts = events.filter(F.col("change_kind") == "insert").select(
        "uuid",
        F.explode(F.sequence(_epoch_day("changed_at"), _epoch_day(deadline))).alias(
            "day"
        ),
        F.struct(
            "change_id", "changed_at", deadline.alias("deadline"), "confirmed", "is_new"
        ).alias("first"),
    )
    corrections = events.filter(F.col("change_kind").isin("update", "delete"))
    corrections = corrections.withColumn("day", _epoch_day("changed_at"))
    join_keys = ["uuid", "day"]
    row_buckets, column_buckets = (
        df.groupBy(*join_keys).agg(F.ceil(F.count("*") / _TILE_SIDE).alias(name))
        for df, name in ((inserts, "rows"), (corrections, "columns"))
    )
    salt_grids = lookup_table(
        row_buckets.join(column_buckets, join_keys).filter(
            F.col("rows") * F.col("columns") > 1
        )
    )

    def add_salt(
        df: DataFrame, id_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        with_grid = df.join(salt_grids, join_keys, "left").fillna(
            1, [salt_col, replica_col]
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        return with_grid.withColumn(
            salt_col, F.pmod(F.xxhash64(id_col), F.col(salt_col))
        ).withColumn(replica_col, all_salts)

    inserts = add_salt(inserts, "first.change_id", "rows", "columns")
    corrections = add_salt(corrections, "change_id", "columns", "rows")
    insert = F.col("first")
    in_window = F.col("changed_at").between(insert["changed_at"], insert["deadline"])
    is_alert = (
        in_window
        & (F.col("change_id") > insert["change_id"])
        & (F.col("is_new") | insert["is_new"])
    )
    return (
        inserts.hint("merge")
        .join(corrections, [*join_keys, "rows", "columns"])
        .filter(is_alert)
        .select(
            "uuid",
            insert["change_id"].alias("insert_id"),
            F.col("change_id").alias("correction_id"),
            "change_kind",
            F.when(~is_delete(), wide("confirmed") - insert["confirmed"]).alias(
                "confirmed_change"
            ),
        )
    )


@dataclass(frozen=True)
class _ChangeDedupStore:
    """Deduplicated changes, partitioned as ``day=<commit day>/batch=<first batch containing the change>``."""

    spark: SparkSession
    path: str
    schema: StructType

    def remember(
        self, changes: DataFrame, batch_id: int, days_around: int = 0
    ) -> tuple[DataFrame, DataFrame]:
        """Store a batch's unseen changes. Return them along with earlier batches' changes from nearby days."""
        days = [
            day
            for day, in changes.select(_epoch_day("changed_at")).distinct().collect()
        ]
        prior_changes = self._read(
            {
                day + offset
                for day in days
                for offset in range(-days_around, days_around + 1)
            },
            batch_id,
        )
        new_changes = materialize(
            changes.distinct().join(prior_changes, "change_id", "left_anti")
        )
        output_df = new_changes.withColumns(
            {"day": _epoch_day("changed_at"), "batch": F.lit(batch_id)}
        ).hint("rebalance", "day")
        writer = output_df.write.option("partitionOverwriteMode", "dynamic").mode(
            "overwrite"
        )
        writer.parquet(self.path, partitionBy=["day", "batch"])
        return new_changes, prior_changes

    def _read(self, days: Iterable[int], before: int) -> DataFrame:
        partition_paths = [
            path
            for day in days
            if filesystem.exists(self.spark, path := f"{self.path}/day={day}")
        ]
        if not partition_paths:
            return create_empty_df(self.spark, self.schema)
        read_schema = (
            StructType(list(self.schema)).add("day", "integer").add("batch", "long")
        )
        stored_df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )
        return stored_df.filter(F.col("batch") < before).select(*self.schema.names)


def _read_change_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return Lake(spark, data_dir).stream("observation_changes", **pace.source_options())


def _epoch_day(timestamp: Column | str) -> Column:
    return F.unix_date(to_calendar_date(timestamp))
