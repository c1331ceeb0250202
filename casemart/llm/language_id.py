"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its n-grams. The filters share hash functions and use one bit per language in
each cell, so the bitwise AND of an n-gram's cells is a bitmask of all matching languages. The prediction is the
language with the highest hit rate after correcting for its filter's false positive rate.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.llm.texts import (
    Texts,
    group_offsets,
    byte_set,
    count_keys,
    expand_groups,
    measure_texts,
    mix64,
    read_bytes,
    segment_sums,
)
from casemart.workspace import materialize, scratch_scope

UNDETERMINED = "und"
# Each language's filter takes 256 KiB, so this caps the amount of data sent to tasks.
MAX_LANGUAGES = 512

_SHORT_BYTES, _LONG_BYTES = 3, 5
_GRAM_BITS = 8 * _LONG_BYTES
_CELL_BITS, _PROBES = 21, 3
_LETTERS = byte_set(string.ascii_lowercase.encode() + bytes(range(128, 256)))


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for ``languages``, most frequent first. Language ``i`` uses bit ``i % 8`` of ``cells[i // 8]``."""

    languages: list[str]
    cells: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter from its fill ratio."""
        fill_ratios = [
            np.mean(self.cells[i // 8] >> i % 8 & 1) for i in range(len(self.languages))
        ]
        return np.array(fill_ratios) ** _PROBES

    def identify(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, its n-gram hit rate corrected for false positives."""
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined
        fp_rates = self.false_positive_rates()[:, None]

        def predict_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            scores = np.maximum(
                (self._hit_shares(texts) - fp_rates) / (1 - fp_rates), 0
            )
            return {
                "lang_pred": np.array(self.languages, object)[scores.argmax(axis=0)],
                "score": scores.max(axis=0),
            }

        prediction = measure_texts(
            text, predict_batch, "lang_pred string, score double"
        )
        return F.when(_has_letter(text), prediction).otherwise(undetermined)

    def _hit_shares(self, texts: pa.Array) -> np.ndarray:
        ngrams, offsets = _ngrams(texts)
        masks = np.bitwise_and.reduce(
            [
                self.cells.take(positions, axis=1)
                for positions in _bloom_positions(ngrams)
            ]
        )
        hits = [
            segment_sums(masks[i // 8] >> i % 8 & 1, offsets)
            for i in range(len(self.languages))
        ]
        return np.array(hits) / np.maximum(np.diff(offsets), 1)


def fit_language_filters(
    docs: DataFrame, min_rate: float = 2.0**-19, min_ratio: float = 0.25
) -> LanguageFilters:
    """Build the filters from the n-gram counts of all rows with a non-null ``lang`` and a letter in ``text``.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_rate`` and at least
    ``min_ratio`` times that in any other language. Using frequency rather than presence prevents quotations and
    mislabelled rows from saturating the filters as the corpus grows, and caps each filter at ``1 / min_rate`` n-grams.
    """
    labelled_df = docs.select("text", "lang").dropna(subset="lang")
    lang_counts_df = (
        labelled_df.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    )
    languages = [row.lang for row in lang_counts_df.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    def build_ngram_keys(batch: pa.RecordBatch) -> np.ndarray:
        ngrams, offsets = _ngrams(batch["text"])
        language_ids = (
            pc.index_in(batch["lang"], pa.array(languages, batch["lang"].type))
            .to_numpy()
            .astype(np.uint64)
        )
        return ngrams | np.repeat(language_ids << _GRAM_BITS, np.diff(offsets))

    with scratch_scope():
        counts_df = materialize(
            count_keys(labelled_df.filter(_has_letter(F.col("text"))), build_ngram_keys)
        ).select(
            F.shiftright("key", _GRAM_BITS).alias("language"),
            (F.col("key") % 2**_GRAM_BITS).alias("gram"),
            "count",
        )
        totals_df = F.broadcast(
            counts_df.groupBy("language").agg(F.sum("count").alias("total"))
        )
        rates_df = counts_df.join(totals_df, "language").withColumn(
            "rate", F.col("count") / F.col("total")
        )
        frequent_df = rates_df.filter(F.col("rate") >= min_rate)
        with_max_rate_df = frequent_df.withColumn(
            "highest", F.max("rate").over(Window.partitionBy("gram"))
        )
        members_df = with_max_rate_df.filter(
            F.col("rate") >= min_ratio * F.col("highest")
        )
        return _build_bloom_filters(members_df, languages)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for each row, without a shuffle.

    Predictions use only ``text``, untruncated. Null texts and texts with no letters get ``und`` with score 0, as do
    all texts if no language was learned. Ties are broken by most training documents, then by language name.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input yields empty output.
    """
    return docs.select("doc_id", filters.identify(F.col("text")).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.1
) -> DataFrame:
    """Return the rows, unchanged, whose text contains a letter and scores at least ``min_score``.

    The score check is skipped if no language was learned.
    """
    text = F.col("text")
    with_letters_df = docs.filter(_has_letter(text))
    return (
        with_letters_df.filter(filters.identify(text)["score"] >= min_score)
        if filters.languages
        else with_letters_df
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a short and a long n-gram for each byte of each lowercased word, along with per-text offsets.

    Each n-gram starts at the preceding byte and is truncated at the end of the word, so zero bytes mark word boundaries.
    """
    words = Texts.of(pc.utf8_lower(texts)).runs(_LETTERS)
    shifted = np.concatenate([np.zeros(1, np.uint8), words.data])
    shifted[words.starts] = 0
    lengths = words.ends - words.starts
    word_idx, positions = expand_groups(lengths)
    long_ngrams = read_bytes(
        shifted,
        words.starts[word_idx] + positions,
        np.minimum(lengths[word_idx] + 1 - positions, _LONG_BYTES),
    )
    short_ngrams = long_ngrams & np.uint64(2 ** (8 * _SHORT_BYTES) - 1)
    return (
        np.column_stack([short_ngrams, long_ngrams]).ravel(),
        2 * group_offsets(lengths)[words.bounds],
    )


def _bloom_positions(ngrams: np.ndarray) -> list[np.ndarray]:
    hashes = mix64(ngrams).view(np.int64)
    return [
        hashes >> probe * _CELL_BITS & 2**_CELL_BITS - 1 for probe in range(_PROBES)
    ]


def _build_bloom_filters(
    members_df: DataFrame, languages: list[str]
) -> LanguageFilters:
    """Build the filters in Spark, collecting only non-zero 64-bit words. Languages with empty filters are dropped."""

    @F.arrow_udf("array<bigint>")
    def hash_to_cells(ngrams: pa.Array) -> pa.Array:
        cells = np.column_stack(
            _bloom_positions(ngrams.to_numpy().view(np.uint64))
        ).ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(ngrams) + 1, dtype=np.int32) * _PROBES, cells
        )

    cells_df = members_df.select(
        "language", F.explode(hash_to_cells("gram")).alias("cell")
    )
    bitmask = F.bit_or(
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), (F.col("cell") % 64).cast("int")
        )
    )
    packed = (
        cells_df.groupBy("language", F.shiftright("cell", 6).alias("word"))
        .agg(bitmask.alias("bits"))
        .toArrow()
    )
    language_ids, row_idx = np.unique(
        packed["language"].to_numpy(), return_inverse=True
    )
    filters = np.zeros((len(language_ids), 2**_CELL_BITS // 64), "<i8")
    filters[row_idx, packed["word"].to_numpy()] = packed["bits"].to_numpy()
    cells = np.zeros(((len(language_ids) + 7) // 8, 2**_CELL_BITS), np.uint8)
    for i, bitset in enumerate(filters):
        cells[i // 8] |= (
            np.unpackbits(bitset.view(np.uint8), bitorder="little") << i % 8
        )
    return LanguageFilters([languages[i] for i in language_ids], cells)
