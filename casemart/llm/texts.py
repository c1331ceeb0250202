"""Text batches stored as flat NumPy arrays for vectorised word splitting, hashing and counting."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from casemart.functions.columns import ColumnOrName

# Approximate amount of text a task processes at a time. A longer text is never split.
CHUNK_BYTES = 2**19
# Per-row overhead counted towards the chunk size.
_ROW_BYTES = 64
# A task merges its partial counts above this many entries, and flushes them to Spark if over half this many remain.
_TALLY_ROWS = 2**20


def byte_set(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for ``members``."""
    return np.isin(np.arange(256), list(members))


NOT_SPACE = ~byte_set(b" \t\n\v\f\r")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given consecutive group sizes."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - group_offsets(sizes)[group_ids]


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each consecutive segment of ``values`` delimited by ``bounds``. Empty segments sum to 0."""
    is_nonempty = bounds[:-1] < bounds[1:]
    totals = np.zeros(len(is_nonempty), dtype)
    totals[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty], dtype=dtype)
    return totals


def read_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Read 1 to 8 bytes at each start offset as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    strided_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    return (
        strided_view[starts]
        & np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)[lengths]
    )


@dataclass(frozen=True)
class Spans:
    """Word or line spans in a batch of texts. Spans ``bounds[i]:bounds[i + 1]`` belong to text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the index of the text that each span belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def strings(self) -> pa.Array:
        """Return the bytes of each span as an Arrow binary array."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        spans_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return spans_and_gaps.take(np.arange(0, len(spans_and_gaps), 2))

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """Dictionary-encode the spans, returning the distinct values and each span's index into them."""
        encoded = self.strings().dictionary_encode()
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
            encoded.indices.to_numpy(),
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span by summing position-dependent hashes of its eight-byte blocks."""
        lengths = self.ends - self.starts
        n_blocks = (lengths + 7) >> 3
        span_ids, positions = expand_groups(n_blocks)
        block_sizes = np.minimum(lengths[span_ids] - 8 * positions, 8)
        blocks = read_bytes(
            self.data, self.starts[span_ids] + 8 * positions, block_sizes
        )
        return segment_sums(
            mix64(mix64(blocks) + (8 * positions + block_sizes).astype(np.uint64)),
            group_offsets(n_blocks),
            np.uint64,
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the ``size``-gram starting at each span, and the number of spans remaining in its text.

        N-grams do not cross text boundaries. The remaining count includes the current span.
        """
        rows = self.rows()
        index = np.arange(len(rows))
        padded = np.zeros(len(rows) + size * len(self.bounds), np.uint64)
        padded[index + size * rows] = self.hashes()
        combined = np.zeros(len(padded) - size, np.uint64)
        for offset in range(size):
            combined = (
                combined * np.uint64(0x9E3779B97F4A7C15)
                + padded[offset : offset - size]
            )
        return mix64(combined[index + size * rows]), self.bounds[rows + 1] - index


@dataclass(frozen=True)
class Texts:
    """The concatenated UTF-8 bytes of a batch of texts, each terminated by a line feed. Nulls are treated as empty."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Build a batch from an Arrow string array."""
        empty = pa.scalar("", texts.type)
        line_feed = pa.scalar("\n", texts.type)
        terminated = pc.binary_join_element_wise(texts.fill_null(""), empty, line_feed)
        bounds = group_offsets(pc.binary_length(terminated).to_numpy())
        return cls(np.frombuffer(terminated.buffers()[2], np.uint8, bounds[-1]), bounds)

    def count(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text that match ``byte_mask``, which must exclude the line feed."""
        return segment_sums(byte_mask.take(self.data), self.bounds)

    def runs(self, byte_mask: np.ndarray = NOT_SPACE) -> Spans:
        """Find maximal runs of bytes matching ``byte_mask`` (words by default). The mask must exclude the line feed."""
        offsets = np.flatnonzero(np.diff(byte_mask.take(self.data), prepend=False))
        starts, ends = offsets.reshape(-1, 2).T.copy()
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.bounds))


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def chunk_slices(lengths: np.ndarray) -> Iterator[slice]:
    """Return slices that split a batch with the given text lengths into chunks of about ``CHUNK_BYTES``."""
    starts = np.flatnonzero(
        np.diff(group_offsets(lengths + _ROW_BYTES)[:-1] // CHUNK_BYTES, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(lengths)])


def measure_texts(
    text: ColumnOrName,
    metrics_fn: Callable[[pa.Array], Mapping[str, object]],
    fields: str,
) -> Column:
    """Compute a struct of ``fields`` for each text. ``metrics_fn`` maps a chunk of texts to one array per field."""
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    def to_struct_array(columns: Mapping[str, object]) -> pa.Array:
        return pa.StructArray.from_arrays(
            [pa.array(columns[f.name], f.type) for f in arrow_fields],
            fields=arrow_fields,
        )

    @F.arrow_udf(schema)
    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_struct_array(metrics_fn(texts[chunk]))
                for chunk in chunk_slices(byte_lengths(texts))
            ]
        )

    return compute_metrics(F.make_valid_utf8(text))


def count_keys(
    rows: DataFrame, key_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return the ``count`` of each 64-bit ``key`` that ``key_fn`` extracts from chunks of ``rows``.

    Requires a ``text`` column. Counts are pre-aggregated within each task, so hot keys do not skew the shuffle.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_counts = []
        for batch in batches:
            for chunk in chunk_slices(byte_lengths(batch["text"])):
                buffered_counts.append(
                    np.unique(key_fn(batch[chunk]).view(np.int64), return_counts=True)
                )
                if sum(len(keys) for keys, _ in buffered_counts) > _TALLY_ROWS:
                    buffered_counts = [_merge_counts(buffered_counts)]
                    if len(buffered_counts[0][0]) > _TALLY_ROWS // 2:
                        yield pa.record_batch(
                            list(buffered_counts.pop()), ["key", "count"]
                        )
        if buffered_counts:
            yield pa.record_batch(
                list(_merge_counts(buffered_counts)), ["key", "count"]
            )

    utf8_rows = rows.withColumn("text", F.make_valid_utf8("text"))
    partial_counts = utf8_rows.mapInArrow(count_partition, "key bigint, count bigint")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)
