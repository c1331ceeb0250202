"""Staged replacement of a table's folder, so that a failed write leaves the previous version intact."""

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from casemart.sources import filesystem
from casemart.workspace import generate_unique_name

# Archive folder for superseded table versions, located alongside the tables.
REPLACED = "_replaced"


@contextmanager
def replacing(spark: SparkSession, root: str, name: str) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to ``root/name`` on success.

    Only the staging folder is ever deleted, and only if the write fails. The previous version is archived
    under ``root/_replaced``, prefixed with the replacement timestamp, until the table's owner removes it.
    """
    target_path = f"{root}/{name}"
    staging_path = f"{root}/{generate_unique_name('incoming')}"
    try:
        yield staging_path
    except BaseException:
        filesystem.delete_scratch(spark, staging_path)
        raise
    if filesystem.exists(spark, target_path):
        now = dt.datetime.now(dt.timezone.utc)
        filesystem.move(
            spark, target_path, f"{root}/{REPLACED}/{now:%Y%m%dT%H%M%S%f}-{name}"
        )
    filesystem.move(spark, staging_path, target_path)
