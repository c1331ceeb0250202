"""Apply a change data capture (CDC) log to observations.

The highest ``change_id`` per uuid wins, regardless of arrival order or duplicate delivery.
``delete`` removes the row; any other change kind is a full-row upsert.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casemart.functions.columns import matching_condition_names
from casemart.operators.screening import without_keys
from casemart.schemas import CHANGES_SCHEMA, OBSERVATIONS_SCHEMA
from casemart.sources.numbered import NumberedTable
from casemart.sources.warehouse import Warehouse
from casemart.workspace import materialize, get_stored_bytes


def is_delete() -> Column:
    """Return whether a change is a delete; false for unchanged rows, whose ``change_kind`` is null."""
    return F.col("change_kind").eqNullSafe("delete")


def winning_changes(changes: DataFrame, *also_per: str) -> DataFrame:
    """Return the latest change per uuid and ``also_per``. Partial aggregation reduces hot keys before the shuffle."""
    group_keys = ["uuid", *also_per]
    payload = F.struct(
        *[column for column in changes.columns if column not in group_keys]
    )
    return (
        changes.groupBy(*group_keys)
        .agg(F.max_by(payload, "change_id").alias("latest"))
        .select(*group_keys, "latest.*")
    )


def get_upsert_rows(latest_changes: DataFrame) -> DataFrame:
    """Return the observation rows to upsert from the latest changes."""
    return latest_changes.filter(~is_delete()).select(*OBSERVATIONS_SCHEMA.names)


def merge_changes(observations: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from ``winning_changes`` to the observations."""
    return without_keys(observations, latest_changes, "uuid").unionByName(
        get_upsert_rows(latest_changes)
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the rows that differ between two snapshots with a unique ``key``, using null-safe comparison.

    The output has the key, ``difference``, the ``changed_columns`` array, and both rows as structs ``old`` and ``new``.
    """
    columns = [column for column in old_df.columns if column != key]
    before, after = F.col("old"), F.col("new")
    sides = [
        df.select(key, F.struct(*columns).alias(side))
        for side, df in (("old", old_df), ("new", new_df))
    ]
    diff_df = sides[0].join(sides[1], key, "full").filter(~before.eqNullSafe(after))
    difference = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed = matching_condition_names(
        {column: ~before[column].eqNullSafe(after[column]) for column in columns}
    )
    changed_columns = F.when(difference == "changed", changed)
    return diff_df.select(
        key,
        difference.alias("difference"),
        changed_columns.alias("changed_columns"),
        "old",
        "new",
    )


class ChangeLedger:
    """Tracks the highest ``change_id`` received for each uuid of a stored table, including deletes."""

    _TABLE = "applied_changes"
    _SCHEMA = StructType([CHANGES_SCHEMA["uuid"], CHANGES_SCHEMA["change_id"]])

    def __init__(self, store: Warehouse):
        self._store = store

    def reset(self) -> None:
        """Clear all recorded changes for a full reload of the table."""
        self._store.recreate(self._TABLE, self._SCHEMA)

    def admit(self, changes: DataFrame) -> DataFrame:
        """Record and return the ``winning_changes`` that are not superseded by a previously recorded change.

        A change that is already recorded is returned again, so that a retry can complete a failed run.
        """
        recorded = (
            self._store.read(self._TABLE)
            .groupBy("uuid")
            .agg(F.max("change_id").alias("recorded"))
        )
        is_stale = (F.col("recorded") > F.col("change_id")).eqNullSafe(True)
        accepted = materialize(
            winning_changes(changes).join(recorded, "uuid", "left").filter(~is_stale)
        )
        self._store.append(
            self._TABLE,
            accepted.filter(~F.col("recorded").eqNullSafe(F.col("change_id"))),
        )
        return accepted.drop("recorded")


class ObservationTable:
    """A merge-on-read observations table that tolerates out-of-order and duplicate changes.

    Change batches are stored alongside the latest snapshot, so write cost scales with the batch, not the table;
    ``compact`` merges the batches into a new snapshot. Each row stores its last ``change_id``, and
    deleted rows remain as tombstones, so a late-arriving older change has no effect. Nothing is
    overwritten, so a failed write leaves the previous state readable. Each instance retains the
    current and previous versions that it wrote.
    """

    _SCHEMA = StructType(
        [field for field in CHANGES_SCHEMA if field.name != "changed_at"]
    )

    def __init__(self, spark: SparkSession, path: str):
        # Snapshot n includes all batches with an id less than n.
        self._snapshots = NumberedTable(spark, f"{path}/snapshots", self._SCHEMA)
        self._batches = NumberedTable(spark, f"{path}/batches", self._SCHEMA)

    def create(self, observations: DataFrame) -> None:
        """Create the table from ``observations`` if it does not already exist."""
        null_change_columns = {
            name: F.lit(None).cast(CHANGES_SCHEMA[name].dataType)
            for name in ("change_id", "change_kind")
        }
        self._snapshots.write(0, observations.withColumns(null_change_columns))

    def apply(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Apply changes as the next batch. Replaying the same ``batch_id`` is a no-op."""
        if batch_id is None:
            batch_id = max(self._batches.numbers(), default=-1) + 1
        self._batches.fold(
            batch_id, winning_changes, since=max(self._snapshots.numbers(), default=0)
        )
        self._batches.write(
            batch_id, winning_changes(changes.select(*self._SCHEMA.names))
        )

    def compact(self, min_share: float = 0.0) -> None:
        """Write a new snapshot if the pending batches total at least ``min_share`` of the latest snapshot's size."""
        pending_ids = self._pending()
        threshold = min_share * get_stored_bytes(self._snapshots.read_last())
        if (
            pending_ids
            and get_stored_bytes(self._batches.read(pending_ids)) >= threshold
        ):
            previous_snapshot_id = max(self._snapshots.numbers(), default=0)
            self._snapshots.write(pending_ids[-1] + 1, self._state(pending_ids))
            self._snapshots.expire(before=previous_snapshot_id)
            self._batches.expire(before=previous_snapshot_id)

    def read(self) -> DataFrame:
        """Return the current rows with their ``last_change_id``, which is null for rows that have never changed."""
        rows = self._state(self._pending()).filter(~is_delete())
        return rows.select(
            *OBSERVATIONS_SCHEMA.names, F.col("change_id").alias("last_change_id")
        )

    def _pending(self) -> list[int]:
        snapshot_id = max(self._snapshots.numbers(), default=0)
        return [
            batch_id for batch_id in self._batches.numbers() if batch_id >= snapshot_id
        ]

    def _state(self, pending_ids: list[int]) -> DataFrame:
        snapshot = self._snapshots.read_last()
        batches = self._batches.read(pending_ids)
        if not pending_ids:
            return snapshot
        was_changed = F.col("change_id").isNotNull()
        unchanged_rows = snapshot.filter(~was_changed).join(
            batches.select("uuid"), "uuid", "left_anti"
        )
        return unchanged_rows.unionByName(
            winning_changes(snapshot.filter(was_changed).unionByName(batches))
        )
