"""Reconstruct the history of the observation table from a snapshot and the subsequent change log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.functions.dates import to_calendar_date
from casemart.operators.changes import is_delete, winning_changes
from casemart.operators.ordering import running_sums
from casemart.operators.screening import left_join_few, with_keys
from casemart.schemas import OBSERVATIONS_SCHEMA
from casemart.workspace import materialize


def build_version_history(observations: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each report: its columns, ``version_no``, ``valid_from`` and ``valid_to``.

    Only the change log is sorted, using range partitioning to tolerate skew on uuid. The snapshot row of a
    changed report enters that sort as just its uuid, and unchanged reports are filtered out of both joins.
    """
    snapshot_keys = with_keys(observations.select("uuid"), changes, "uuid")
    events = changes.distinct().unionByName(snapshot_keys, allowMissingColumns=True)
    counters = {"event_no": F.lit(1), "version_no": (~is_delete()).cast("int")}
    numbered = running_sums(
        events, [F.asc_nulls_first("change_id")], counters, within=["uuid"]
    )
    numbered = materialize(numbered.filter(F.col("change_id").isNotNull()))

    end_times = numbered.select(
        "uuid",
        (F.col("event_no") - 1).alias("event_no"),
        F.col("changed_at").alias("valid_to"),
    )
    initial = left_join_few(
        observations, end_times.filter(F.col("event_no") == 1), "uuid"
    ).withColumn("version_no", F.lit(1))
    upserts = numbered.filter(~is_delete()).join(
        end_times, ["uuid", "event_no"], "left"
    )
    return initial.unionByName(upserts, allowMissingColumns=True).select(
        *OBSERVATIONS_SCHEMA.names,
        F.col("version_no").cast("int"),
        F.col("changed_at").alias("valid_from"),
        "valid_to"
    )


def end_of_day_versions(observations: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the versions that were current at the end of a day, valid over [``known_from``, ``known_until``).

    A null bound means unbounded. An out-of-order change, committed after one with a higher id, is ignored.
    """
    daily_changes = winning_changes(
        changes.withColumn("known_from", to_calendar_date("changed_at")), "known_from"
    )
    history_window = Window.partitionBy("uuid").orderBy("known_from")
    effective = materialize(
        daily_changes.withColumn(
            "highest_so_far", F.max("change_id").over(history_window)
        )
        .filter(F.col("change_id") == F.col("highest_so_far"))
        .withColumn("known_until", F.lead("known_from").over(history_window))
        .select(*OBSERVATIONS_SCHEMA.names, "change_kind", "known_from", "known_until")
    )
    first_change = effective.groupBy("uuid").agg(
        F.min("known_from").alias("known_until")
    )
    initial = left_join_few(observations, first_change, "uuid")
    return (
        effective.filter(~is_delete())
        .drop("change_kind")
        .unionByName(initial, allowMissingColumns=True)
    )


def change_days(changes: DataFrame) -> Column:
    """Return the array of distinct commit dates as a scalar subquery."""
    return changes.select(F.collect_set(to_calendar_date("changed_at"))).scalar()


def expand_as_of_days(versions: DataFrame, days: Column) -> DataFrame:
    """Explode ``end_of_day_versions`` into one row per date in ``days`` on which each was valid, as ``known_on``."""

    def is_valid_on(day: Column) -> Column:
        return F.coalesce(F.col("known_from") <= day, F.lit(True)) & F.coalesce(
            day < F.col("known_until"), F.lit(True)
        )

    exploded = versions.withColumn("days", days).withColumn(
        "known_on", F.explode(F.filter("days", is_valid_on))
    )
    return exploded.drop("days", "known_from", "known_until")
