"""Streaming aggregations over site reports.

Per-site state is kept in a table to which each batch appends only the sites it contains. Compaction keeps that
table at about one row per site, regardless of history length. Reports are pre-aggregated before the shuffle, so
high-volume sites do not cause skew.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemart.functions.numbers import wide
from casemart.operators.ordering import shared_places
from casemart.operators.series import dated_reports
from casemart.schemas import SITE_KEY
from casemart.sources.lake import Lake
from casemart.sources.numbered import NumberedTable
from casemart.streaming.runner import DEFAULT_TRIGGER, Pace
from casemart.workspace import broadcast_if_small, materialize, resolve_output_folder

_SITE_SCHEMA = "country string, lat_ float, long_ float"
_REPORT_TYPE = "struct<report_day: date, uuid: bigint, confirmed: int, deaths: int>"
_CURRENT_SCHEMA = f"{_SITE_SCHEMA}, current {_REPORT_TYPE}, previous {_REPORT_TYPE}"
_TOTALS_SCHEMA = "country string, sites bigint, confirmed bigint, deaths bigint, latest_day date, place int"
_SPELL_TYPE = (
    "struct<first_day: date, last_day: date, reports: bigint, max_confirmed: int>"
)
_SPELLS_SCHEMA = f"{_SITE_SCHEMA}, spells array<{_SPELL_TYPE}>, batch bigint"


def stream_country_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain country totals and ranks based on each site's latest report.

    Each batch updates the totals incrementally with the deltas of the sites whose latest report changed.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    state_table = NumberedTable(spark, f"{out_dir}/current_reports", _CURRENT_SCHEMA)
    totals_table = NumberedTable(spark, f"{out_dir}/country_totals", _TOTALS_SCHEMA)

    def process_batch(reports: DataFrame, batch_id: int) -> None:
        state_table.fold(batch_id, _get_latest_reports)
        latest_report = F.max(
            F.struct("report_day", "uuid", "confirmed", "deaths")
        ).alias("current")
        incoming_df = materialize(reports.groupBy(*SITE_KEY).agg(latest_report))
        existing_df = (
            _read_site_state(state_table, batch_id, incoming_df)
            .groupBy(*SITE_KEY)
            .agg(F.max("current").alias("previous"))
        )
        is_newer = F.col("previous").isNull() | (F.col("current") > F.col("previous"))
        state_table.write(
            batch_id,
            incoming_df.join(existing_df, list(SITE_KEY), "left").filter(is_newer),
        )
        totals = _update_country_totals(
            totals_table.read_last(before=batch_id), state_table.read([batch_id])
        )
        totals_table.write(batch_id, shared_places(totals, "confirmed", key="country"))
        totals_table.expire(before=batch_id - 1)

    pace.run(
        _read_report_stream(spark, data_dir, pace).filter(
            F.col("confirmed").isNotNull()
        ),
        process_batch,
        out_dir,
    )
    return totals_table.read_last()


def stream_reporting_spells(
    spark: SparkSession,
    data_dir: str,
    max_gap_days: int = 7,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Sessionize each site's reports into spells. A late report that bridges a gap merges the adjacent spells."""
    out_dir = resolve_output_folder(spark, out_dir)
    state_table = NumberedTable(spark, f"{out_dir}/reporting_spells", _SPELLS_SCHEMA)

    def process_batch(reports: DataFrame, batch_id: int) -> None:
        state_table.fold(batch_id, _get_latest_spells)
        by_day = reports.groupBy(
            *SITE_KEY,
            F.col("report_day").alias("first_day"),
            F.col("report_day").alias("last_day"),
        )
        incoming_df = materialize(
            by_day.agg(
                F.count("*").alias("reports"), F.max("confirmed").alias("max_confirmed")
            )
        )
        existing_df = _get_latest_spells(
            _read_site_state(state_table, batch_id, incoming_df)
        ).select(*SITE_KEY, F.inline("spells"))
        spells = _merge_intervals_into_spells(
            incoming_df.unionByName(existing_df), max_gap_days
        )
        state_table.write(
            batch_id, spells.withColumn("batch", F.lit(batch_id).cast("bigint"))
        )

    pace.run(_read_report_stream(spark, data_dir, pace), process_batch, out_dir)
    return _get_latest_spells(state_table.read_all()).select(
        *SITE_KEY, F.inline("spells")
    )


def _read_report_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return dated_reports(
        Lake(spark, data_dir).stream("observations", **pace.source_options())
    )


def _read_site_state(
    state_table: NumberedTable, before: int, incoming_df: DataFrame
) -> DataFrame:
    """Read the state from earlier batches for the sites in ``incoming_df``, which must be materialized."""
    return state_table.read_all(before).join(
        broadcast_if_small(incoming_df), list(SITE_KEY), "left_semi"
    )


def _get_latest_reports(versions: DataFrame) -> DataFrame:
    return versions.groupBy(*SITE_KEY).agg(
        F.max("current").alias("current"), F.max("previous").alias("previous")
    )


def _update_country_totals(totals: DataFrame, site_updates: DataFrame) -> DataFrame:
    count_cols = ("confirmed", "deaths")
    deltas = site_updates.select(
        "country",
        F.col("previous").isNull().cast("bigint").alias("sites"),
        *[
            (
                F.zeroifnull(wide(f"current.{name}")) - F.zeroifnull(f"previous.{name}")
            ).alias(name)
            for name in count_cols
        ],
        F.col("current.report_day").alias("latest_day"),
    )
    sums = [F.sum(name).alias(name) for name in ("sites", *count_cols)]
    by_country = deltas.unionByName(totals.drop("place")).groupBy("country")
    return by_country.agg(*sums, F.max("latest_day").alias("latest_day"))


def _get_latest_spells(versions: DataFrame) -> DataFrame:
    return versions.groupBy(*SITE_KEY).agg(
        F.max_by("spells", "batch").alias("spells"), F.max("batch").alias("batch")
    )


def _merge_intervals_into_spells(intervals: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each site's date intervals into a ``spells`` array, whose size is bounded by the number of days."""
    site_window = Window.partitionBy(*SITE_KEY).orderBy("first_day")
    previous_end = F.max("last_day").over(
        site_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals.withColumn(
        "opens", F.datediff("first_day", previous_end) > max_gap_days
    )
    spell = F.struct(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("reports").alias("reports"),
        F.max("max_confirmed").alias("max_confirmed"),
    )
    with_spell_ids = flagged_df.withColumn("run", F.count_if("opens").over(site_window))
    spells = with_spell_ids.groupBy(*SITE_KEY, "run").agg(spell.alias("spell"))
    return spells.groupBy(*SITE_KEY).agg(F.collect_list("spell").alias("spells"))
