"""MinHash signatures, LSH banding, and sequential Bayesian verification of candidate pairs that share a band.

Based on Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search" (2012):
signatures are compared in batches, and a pair is pruned as soon as its posterior probability of reaching the
threshold is too low. Pairs that pass every batch are verified against their full shingle sets.
"""

import math
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.llm.texts import (
    Texts,
    byte_lengths,
    chunk_slices,
    measure_texts,
    mix64,
    segment_sums,
)

# Signatures store the low 16 bits of each minimum; a collision can only retain a pair, never prune it.
_SIGNATURE_DTYPE = np.dtype("<u2")


class MinHash:
    """Matches texts whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``min_percent``.

    Words are split on ASCII whitespace and A-Z is lowercased; a text with fewer words is a single shingle. The false
    negative rate at the threshold is at most ``miss_probability``: half of that budget sets the number of ``bands``,
    and half sets ``least_matches`` for each batch. Pairs below the threshold never match.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        min_percent: int = 75,
        miss_probability: float = 1e-5,
        band_rows: int = 5,
        batch_hashes: int = 32,
        seed: int = 0,
    ) -> None:
        if not (0 < min_percent < 100 and 0 < miss_probability < 1):
            raise ValueError(
                "min_percent must lie between 0 and 100, and miss_probability between 0 and 1"
            )
        self.shingle_words = shingle_words
        self.min_percent = min_percent
        self.band_rows = band_rows
        self.seed = seed
        threshold = min_percent / 100
        eps = miss_probability / 2
        self.bands = math.ceil(math.log(eps) / math.log(1 - threshold**band_rows))
        self.hashes = self.bands * band_rows
        batch_ends = [*range(batch_hashes, self.hashes, batch_hashes), self.hashes]
        self.least_matches = {
            end: _min_required_matches(end, threshold, eps / len(batch_ends))
            for end in batch_ends
        }

    def sketch(self, text: Column) -> Column:
        """Return a struct of the shingle set's size (``n_shingles``), 128-bit ``fingerprint`` and ``signature``."""
        return measure_texts(
            text,
            self._sketch,
            "n_shingles bigint, fingerprint binary, signature binary",
        )

    def lone_shingles(self, docs: DataFrame) -> DataFrame:
        """Return the ``count`` of shingles found in no other row of ``docs``, for each ``doc_id`` that has any."""

        def count_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in (
                batch[chunk]
                for batch in batches
                for chunk in chunk_slices(byte_lengths(batch["text"]))
            ):
                shingles, offsets = self._hashed_sets(rows["text"])
                distinct, first_idx, counts = np.unique(
                    shingles.view(np.int64), return_index=True, return_counts=True
                )
                doc_ids = rows["doc_id"].take(
                    np.searchsorted(offsets, first_idx, side="right") - 1
                )
                yield pa.record_batch(
                    {"shingle": distinct, "doc_id": doc_ids, "holders": counts}
                )

        partial_counts = docs.select("doc_id", "text").mapInArrow(
            count_shingles, "shingle bigint, doc_id bigint, holders bigint"
        )
        totals = partial_counts.groupBy("shingle").agg(
            F.min("doc_id").alias("doc_id"), F.sum("holders").alias("holders")
        )
        return totals.filter("holders = 1").groupBy("doc_id").count()

    def buckets(self, signature: Column) -> Column:
        """Return an array of LSH bucket keys, one hash per band."""
        width = self.band_rows * _SIGNATURE_DTYPE.itemsize
        bands = [
            F.xxhash64(F.lit(band), F.substring(signature, band * width + 1, width))
            for band in range(self.bands)
        ]
        return F.array(*bands)

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return edges ``a``-``b``, at most one per row, with the same connected components as a tile's similar pairs.

        Rows have ``doc_id``, ``signature``, ``text`` and ``side``. Side -1 is compared with 1, and 0 with itself.
        The most likely pairs are verified first, and pairs that are already connected are skipped.
        """
        tile = tile.sort_by("doc_id")
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), _SIGNATURE_DTYPE
        ).reshape(len(tile), -1)
        candidate_pairs = self.prune(
            signatures, *self._banded_pairs(signatures, tile["side"].to_numpy())
        )
        get_shingles = cache(lambda row: self._shingles(tile["text"][row].as_py()))
        labels = list(range(len(tile)))
        for a, b in candidate_pairs.tolist():
            if labels[a] != labels[b] and self._are_similar(
                get_shingles(a), get_shingles(b)
            ):
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
        ids = tile["doc_id"].to_numpy()
        has_edge = ids != ids[labels]
        return pa.table({"a": ids[has_edge], "b": ids[labels][has_edge]})

    def prune(self, signatures: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the row pairs that meet every batch's match threshold, sorted by descending match count."""
        matches, start = np.zeros(len(a), np.int64), 0
        for end, min_matches in self.least_matches.items():
            batch = signatures[:, start:end]
            matches += (batch[a] == batch[b]).sum(axis=1)
            keep_mask = matches >= min_matches
            a = a[keep_mask]
            b = b[keep_mask]
            matches = matches[keep_mask]
            start = end
        return np.column_stack([a, b])[np.argsort(-matches, kind="stable")]

    def _banded_pairs(
        self, signatures: np.ndarray, side: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        weights = mix64(np.arange(1, self.band_rows + 1, dtype=np.uint64))
        bands = (signatures.reshape(len(side), self.bands, -1) @ weights).T
        left = np.flatnonzero(side <= 0)
        right = np.flatnonzero(side >= 0)
        i, j = np.nonzero((bands[:, left, None] == bands[:, None, right]).any(axis=0))
        dedup_mask = (side[left[i]] != 0) | (i < j)
        return left[i[dedup_mask]], right[j[dedup_mask]]

    def _shingles(self, text: str) -> set[bytes]:
        words = text.encode().lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def _are_similar(self, left: set[bytes], right: set[bytes]) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.min_percent * (
            len(left) + len(right) - overlap
        )

    def _hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's distinct shingle hashes, and the per-text offsets into it."""
        words = Texts.of(pc.ascii_lower(texts)).runs()
        windows, words_left = words.windows(self.shingle_words)
        rows = words.rows()
        is_shingle = words_left >= np.minimum(words.counts(), self.shingle_words)[rows]
        windows = windows[is_shingle]
        rows = rows[is_shingle]
        order = np.argsort(keys := windows + mix64(rows.astype(np.uint64)))
        is_distinct = np.ones(len(keys), bool)
        is_distinct[order[1:][np.diff(keys[order]) == 0]] = False
        return windows[is_distinct], np.searchsorted(
            rows[is_distinct], np.arange(len(texts) + 1)
        )

    def _sketch(self, texts: pa.Array) -> dict[str, object]:
        shingles, offsets = self._hashed_sets(texts)
        # Shingle hashes are already uniform, so multiplying by an odd number is a sufficient permutation.
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.hashes, dtype=np.uint32
            )
            | 1
        )
        values = shingles.astype(np.uint32) | 1
        non_empty = np.flatnonzero(np.diff(offsets))
        signatures = np.zeros((len(texts), self.hashes), _SIGNATURE_DTYPE)
        for i, multiplier in enumerate(multipliers):
            signatures[non_empty, i] = (
                np.minimum.reduceat(values * multiplier, offsets[non_empty]) >> 1
            )
        fingerprints = np.column_stack(
            [
                segment_sums(part, offsets, np.uint64)
                for part in (shingles, mix64(shingles))
            ]
        )
        return {
            "n_shingles": np.diff(offsets),
            "fingerprint": [row.tobytes() for row in fingerprints],
            "signature": [row.tobytes() for row in signatures],
        }


def _min_required_matches(num_hashes: int, threshold: float, eps: float) -> int:
    """Return the minimum number of matches among ``num_hashes`` hashes that a pair needs to avoid pruning.

    Under a uniform prior, P(similarity >= t | m of n match) = P(Binomial(n + 1, t) <= m). The probability of pruning
    a pair at the threshold is at most that posterior divided by 1 - t, so the posterior cutoff is ``eps * (1 - t)``.
    """
    n = num_hashes + 1
    log_p = math.log(threshold)
    log_q = math.log(1 - threshold)
    posteriors = accumulate(
        math.exp(math.log(math.comb(n, m)) + m * log_p + (n - m) * log_q)
        for m in range(n)
    )
    return sum(posterior < eps * (1 - threshold) for posterior in posteriors)
