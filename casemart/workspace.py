"""Scratch storage and concurrency helpers for jobs that run multiple Spark actions.

Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.sources import filesystem

_Result = TypeVar("_Result")

# Maximum on-disk size of a table to broadcast.
BROADCAST_BYTES = 10 * 2**20

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="casemart-"))
    return sc.getCheckpointDir()


def generate_unique_name(prefix: str) -> str:
    """Generate a unique name that is valid for directories and databases."""
    return f"{prefix}_{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if provided, otherwise a unique path under the shared root."""
    return out_dir or f"{get_shared_root(spark)}/{generate_unique_name('output')}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a new scratch directory and read it back.

    This truncates the lineage, avoids recomputation across consumers, and provides size statistics.
    The directory is deleted when the enclosing ``scratch_scope`` exits, or at application exit if there is none.
    """
    return _store(frame, _scope.get())


def materialize_result(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` and immediately delete its intermediate scratch data."""
    outer_scope = _scope.get()
    with scratch_scope():
        return _store(build_df(), outer_scope)


def _store(frame: DataFrame, scope: ExitStack | None) -> DataFrame:
    spark = frame.sparkSession
    scratch_dir = f"{get_shared_root(spark)}/{generate_unique_name('scratch')}"
    frame.write.parquet(scratch_dir)
    if scope is None:
        filesystem.delete_scratch(spark, scratch_dir, on_exit=True)
    else:
        scope.callback(filesystem.delete_scratch, spark, scratch_dir)
    return spark.read.schema(frame.schema).parquet(scratch_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the directories ``materialize`` created in this scope on exit. Use for steps that write their output."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def get_stored_bytes(df: DataFrame) -> int:
    """Return the on-disk size of a file-backed DataFrame without triggering a Spark job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Prepare a file-backed DataFrame for a join with a large, possibly skewed table.

    Up to ``BROADCAST_BYTES`` it is broadcast to avoid shuffling the large side. Above that, both sides are
    shuffled and adaptive query execution splits skewed partitions. That requires both sides to come directly
    from a shuffle, not from an aggregation, which is another reason to materialize the DataFrame first.
    """
    return F.broadcast(df) if get_stored_bytes(df) <= BROADCAST_BYTES else df


def lookup_table(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and mark it for broadcast if it is small enough."""
    return broadcast_if_small(materialize(frame))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], _Result]]
) -> list[_Result]:
    """Run independent Spark actions concurrently. Wait for all to finish, then raise the first failure, if any."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
