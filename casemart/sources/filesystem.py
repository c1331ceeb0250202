"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_incomplete_write(spark: SparkSession, path: str) -> bool:
    """Detect a failed or running initial write: a folder without ``_SUCCESS`` that is empty or has ``_temporary``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.isDirectory(hadoop_path) or exists(spark, f"{path}/_SUCCESS"):
        return False
    return exists(spark, f"{path}/_temporary") or len(fs.listStatus(hadoop_path)) == 0


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the folders in ``parent`` that contain a ``_SUCCESS`` marker."""
    escaped_parent = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", parent)
    fs, marker_glob = _resolve_hadoop_path(spark, f"{escaped_parent}/*/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(marker_glob) or []
    ]


def delete_scratch(
    spark: SparkSession, scratch_folder: str, on_exit: bool = False
) -> None:
    """Delete a scratch folder created by this run, either immediately or on application exit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_folder)
    if on_exit:
        fs.deleteOnExit(hadoop_path)
    else:
        fs.delete(hadoop_path, True)
