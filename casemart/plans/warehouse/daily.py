"""Daily warehouse refresh job with a previous-day dependency, retries and a run log."""

import datetime as dt
import logging
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.functions.numbers import total
from casemart.operators.relational import join_null_safe
from casemart.operators.star import DIM_DATE, FACT_TABLE, StarSchemaBuilder
from casemart.plans.warehouse.refresh import refresh
from casemart.sources.lake import Lake
from casemart.sources.literals import create_single_row_df
from casemart.sources.protocols import Source
from casemart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

RUN_LOG = "refresh_runs"
_RUN_LOG_SCHEMA = (
    "run_day date, attempt int, outcome string, error string, finished_at timestamp"
)


class PreviousRunMissingError(RuntimeError):
    """Raised when the previous day has no successful run."""


def refresh_for_day(
    day: dt.date,
    source: Source,
    lake: Lake,
    warehouse: Warehouse,
    retries: int = 1,
    retry_delay_s: float = 0,
    star_builder: StarSchemaBuilder | None = None,
) -> DataFrame:
    """Run the refresh for ``day``, retrying up to ``retries`` times, and return its table row counts.

    Each attempt is appended to the lake's ``refresh_runs`` table. The previous day's run must have
    succeeded, unless no earlier day has been logged.
    """
    attempt = _count_previous_attempts(lake, day)
    last_attempt = attempt + 1 + retries
    while True:
        attempt += 1
        try:
            table_counts = refresh(source, lake, warehouse, star_builder)
        except Exception as error:
            _log_attempt(
                lake, day, attempt, "failed", f"{type(error).__name__}: {error}"
            )
            if attempt >= last_attempt:
                raise
            logger.warning(
                "attempt %d of the refresh for %s failed and will be retried: %s",
                attempt,
                day,
                error,
            )
            time.sleep(retry_delay_s)
        else:
            _log_attempt(lake, day, attempt, "succeeded")
            return table_counts


def get_daily_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return control totals for a completed refresh: the fact count and sum of ``confirmed`` per stored date."""
    daily_totals = (
        warehouse.read(FACT_TABLE)
        .groupBy("date_id")
        .agg(F.count("*").alias("facts"), total("confirmed").alias("confirmed_sum"))
    )
    return join_null_safe(
        warehouse.read(DIM_DATE.name).select("date_id"),
        daily_totals,
        ["date_id"],
        "left",
    ).fillna(0)


def _count_previous_attempts(lake: Lake, day: dt.date) -> int:
    if not lake.has(RUN_LOG):
        return 0
    run_day = F.col("run_day")
    previous_day = day - dt.timedelta(days=1)
    earlier_runs, previous_day_successes, attempts = (
        lake.read(RUN_LOG)
        .agg(
            F.count_if(run_day < day),
            F.count_if((run_day == previous_day) & (F.col("outcome") == "succeeded")),
            F.count_if(run_day == day),
        )
        .first()
    )
    if earlier_runs and not previous_day_successes:
        raise PreviousRunMissingError(
            f"the refresh for {previous_day} has not succeeded, so {day} cannot start"
        )
    return attempts


def _log_attempt(
    lake: Lake, day: dt.date, attempt: int, outcome: str, error: str | None = None
) -> None:
    now = dt.datetime.now(dt.timezone.utc)
    entry = {
        "run_day": day,
        "attempt": attempt,
        "outcome": outcome,
        "error": error,
        "finished_at": now,
    }
    lake.append(RUN_LOG, create_single_row_df(lake.spark, _RUN_LOG_SCHEMA, **entry))
