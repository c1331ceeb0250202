"""Parquet tables written in numbered parts, for jobs that need crash recovery and idempotent retries."""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casemart.sources import filesystem
from casemart.sources.literals import create_empty_df
from casemart.workspace import get_stored_bytes

# Minimum number of similarly sized parts that triggers a compaction.
_PARTS_PER_COMPACTION = 4


@dataclass(frozen=True)
class NumberedTable:
    """A table with one folder per part, written in ascending order. A part is visible only once committed.

    Read all parts for an append-only table, or only the latest if each part is a full snapshot.
    ``part=3-6`` is a compaction of parts 3 to 6. It is identified by its last number and supersedes those parts.
    An instance deletes only superseded folders that it wrote itself, never those of an earlier run.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    _written: set[tuple[int, int]] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def write(self, part_number: int, df: DataFrame) -> None:
        """Write a part, unless an earlier attempt already committed it."""
        if not filesystem.exists(
            self.spark, f"{self._folder(part_number, part_number)}/_SUCCESS"
        ):
            self._store(part_number, part_number, df)

    def numbers(self, before: int | None = None) -> list[int]:
        """Return the committed part numbers in ascending order, optionally only those below ``before``."""
        return [last for _, last in self._spans(before)]

    def read(self, part_numbers: Iterable[int]) -> DataFrame:
        """Read the given parts."""
        requested_parts = set(part_numbers)
        return self._read(
            [span for span in self._spans() if span[1] in requested_parts]
        )

    def read_all(self, before: int | None = None) -> DataFrame:
        """Read all committed parts."""
        return self._read(self._spans(before))

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest committed part."""
        return self._read(self._spans(before)[-1:])

    def fold(
        self,
        before: int,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        since: int = 0,
    ) -> None:
        """Compact the newest parts below ``before``, from the oldest that is no larger than its successors combined.

        A row is rewritten only when its part roughly doubles in size, so the part count is logarithmic in the
        table size. Superseded parts are retained for active readers until the next call.
        """
        spans = self._spans()
        self._remove(self._written.difference(spans))
        spans = [
            (first, last) for first, last in spans if since <= first and last < before
        ]
        if len(spans) < _PARTS_PER_COMPACTION:
            return
        sizes = [get_stored_bytes(self._read([span])) for span in spans]
        candidate_starts = range(len(spans) - _PARTS_PER_COMPACTION + 1)
        if (
            start := next(
                (i for i in candidate_starts if sizes[i] <= sum(sizes[i + 1 :])), None
            )
        ) is not None:
            df = self._read(spans[start:])
            self._store(
                spans[start][0],
                spans[-1][1],
                combine(df) if combine else df.hint("rebalance"),
            )

    def expire(self, before: int) -> None:
        """Delete the parts below ``before`` that this instance wrote."""
        self._remove({span for span in self._written if span[1] < before})

    def _spans(self, before: int | None = None) -> list[tuple[int, int]]:
        folder_names = filesystem.list_committed_folders(self.spark, self.path)
        matches = filter(
            None,
            (re.fullmatch(r"part=(\d+)(?:-(\d+))?", name) for name in folder_names),
        )
        spans = []
        for first, last in sorted(
            ((int(m[1]), int(m[2] or m[1])) for m in matches),
            key=lambda s: (s[0], -s[1]),
        ):
            if not spans or first > spans[-1][1]:
                spans.append((first, last))
        return [span for span in spans if before is None or span[1] < before]

    def _read(self, spans: list[tuple[int, int]]) -> DataFrame:
        if not spans:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[self._folder(*span) for span in spans]
        )

    def _store(self, first: int, last: int, df: DataFrame) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet(self._folder(first, last))
        self._written.add((first, last))

    def _remove(self, owned_spans: set[tuple[int, int]]) -> None:
        for span in owned_spans:
            self._written.remove(span)
            filesystem.delete_scratch(self.spark, self._folder(*span))

    def _folder(self, first: int, last: int) -> str:
        return f"{self.path}/part={last if first == last else f'{first}-{last}'}"
