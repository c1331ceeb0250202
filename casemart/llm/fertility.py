"""Quality filtering based on tokeniser fertility: reject documents whose metrics are outliers for their language.

Four metrics are computed per public vocabulary: characters per token, the fraction of byte-fallback tokens, and the
Shannon and collision entropies of the tokens. Collision entropy drops sharply when a few tokens dominate, such as
separators in menus and keyword lists. Typical values vary by language and script, so each (language, script) group
has its own bounds, derived from the quartiles of all its documents.
"""

import math
import unicodedata
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.functions.columns import matching_condition_names
from casemart.llm.repetition import count_repeated_lines, count_repeated_words
from casemart.llm.texts import (
    NOT_SPACE,
    Spans,
    Texts,
    group_offsets,
    byte_set,
    expand_groups,
    measure_texts,
    segment_sums,
)
from casemart.llm.vocabularies import Vocabulary
from casemart.operators.relational import join_null_safe
from casemart.workspace import lookup_table, materialize

_SYMBOLS = byte_set(b"#*$%&|<>")
_UTF8_START_BYTES = ~byte_set(bytes(range(0x80, 0xC0)))
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Shannon entropy is normalised by the maximum entropy for the text's token count, with the count capped at this value.
_ENTROPY_TOKENS = 256
# Maximum number of encoded words cached per task and vocabulary.
_WORD_CACHE_SIZE = 2**17
# Token merging is slow on very long words, so they are encoded in segments of this many characters.
_SEGMENT_CHARS = 256


@dataclass(frozen=True)
class MetricBounds:
    """Fallback bounds for a metric when none can be fitted, and the minimum distance of fitted bounds from the median.

    If ``high`` is infinite, no upper bound is fitted either.
    """

    low: float
    high: float
    min_margin: float


DEFAULT_BOUNDS = {
    "chars_per_token": MetricBounds(0.5, 8.0, 0.35),
    "fallback_share": MetricBounds(0.0, 0.5, 0.05),
    "token_entropy": MetricBounds(0.5, 2.0, 0.1),
    "collision_entropy": MetricBounds(3.0, math.inf, 1.0),
}


def measure_fertility(
    docs: DataFrame, vocabularies: Mapping[str, Vocabulary]
) -> DataFrame:
    """Return ``doc_id``, ``lang``, the dominant ``script``, counts and ``<vocabulary>_<metric>`` columns for each row.

    Words are split on ASCII whitespace and encoded individually, so whitespace produces no tokens. The counts are
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line)
    and ``n_repeat_words`` (words in repeated trigrams). All counts and metrics are zero for a text with no words,
    and the script is null for a text with no letters.
    """
    script_names, script_lookup = _script_table()
    encoders = {}

    def compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
        text_batch = Texts.of(texts)
        words = text_batch.runs()
        columns = {
            "script": script_names[
                _dominant_scripts(text_batch, script_lookup, len(script_names))
            ],
            "n_words": words.counts(),
            "word_chars": text_batch.count(NOT_SPACE & _UTF8_START_BYTES),
            "n_symbols": text_batch.count(_SYMBOLS),
            "n_dup_lines": count_repeated_lines(text_batch, words),
            "n_repeat_words": count_repeated_words(words, 3),
        }
        distinct_words, word_ids = words.distinct()
        for name, vocabulary in vocabularies.items():
            if name not in encoders:
                encoders[name] = _word_encoder(vocabulary)
            tokens, offsets = _gather_tokens(
                list(map(encoders[name], distinct_words)), word_ids, words
            )
            n_tokens = np.maximum(np.diff(offsets), 1)
            columns[f"{name}_chars_per_token"] = columns["word_chars"] / n_tokens
            columns[f"{name}_fallback_share"] = (
                segment_sums(vocabulary.is_fallback[tokens], offsets) / n_tokens
            )
            shannon, collision = _entropies(tokens, offsets)
            columns[f"{name}_token_entropy"] = shannon / np.log2(
                np.clip(n_tokens, 2, _ENTROPY_TOKENS)
            )
            columns[f"{name}_collision_entropy"] = collision
        return columns

    metric_fields = [
        f"{name}_{metric} double" for name in vocabularies for metric in DEFAULT_BOUNDS
    ]
    schema = ", ".join(
        [
            "script string",
            *(f"{name} bigint" for name in _COUNT_COLUMNS),
            *metric_fields,
        ]
    )
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    metrics_df = docs.select(
        "doc_id",
        lang.alias("lang"),
        measure_texts("text", compute_metrics, schema).alias("found"),
    )
    return metrics_df.select("doc_id", "lang", "found.*")


def apply_quality_rules(
    docs: DataFrame,
    vocabularies: Mapping[str, Vocabulary],
    min_words: int = 50,
    max_repeat_percent: int = 50,
    iqr_multiplier: float = 3.0,
    min_group_size: int = 20,
) -> DataFrame:
    """Return the ``measure_fertility`` columns plus ``base_failed``, ``out_of_band`` (metric names) and ``kept``.

    A text fails the base rules if it has fewer than ``min_words`` words (including null and empty texts) or more
    than ``max_repeat_percent`` percent repeated words. Passing texts determine the inclusive bounds for their
    language and script: ``iqr_multiplier`` interquartile ranges beyond the quartiles. A null ``lang`` is treated as
    a separate language. Groups with fewer than ``min_group_size`` texts or no script use ``DEFAULT_BOUNDS``.
    ``kept`` is true if the text passes the base rules and all its metrics are within bounds.
    Long texts are not truncated. Null ids and duplicate rows are preserved, other columns are ignored, and
    empty input yields empty output.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    metrics_df = materialize(
        measure_fertility(docs, vocabularies).withColumn("base_failed", base_failed)
    )
    metric_defaults = {
        f"{name}_{metric}": defaults
        for name in vocabularies
        for metric, defaults in DEFAULT_BOUNDS.items()
    }
    bounds_df = lookup_table(
        _fit_bounds(
            metrics_df.filter(~F.col("base_failed")),
            metric_defaults,
            iqr_multiplier,
            min_group_size,
        )
    )
    outlier_conditions = {}
    for name, defaults in metric_defaults.items():
        low = F.coalesce(f"low_{name}", F.lit(defaults.low))
        high = F.coalesce(f"high_{name}", F.lit(defaults.high))
        outlier_conditions[name] = ~F.col(name).between(low, high)
    joined_df = join_null_safe(metrics_df, bounds_df, ["lang", "script"], "left")
    flagged_df = joined_df.select(
        *metrics_df.columns,
        F.array_join(matching_condition_names(outlier_conditions), ",").alias(
            "out_of_band"
        ),
    )
    return flagged_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("out_of_band") == "")
    )


def _fit_bounds(
    metrics_df: DataFrame,
    metric_defaults: Mapping[str, MetricBounds],
    iqr_multiplier: float,
    min_group_size: int,
) -> DataFrame:
    """Fit IQR bounds per language and script. Rounding to two decimals limits each histogram to a few hundred bins."""
    quartiles = [
        F.percentile(F.round(name, 2), [0.25, 0.5, 0.75]).alias(name)
        for name in metric_defaults
    ]
    stats_df = (
        metrics_df.dropna(subset="script")
        .groupBy("lang", "script")
        .agg(F.count("*").alias("texts"), *quartiles)
    )
    bounds = []
    for name, defaults in metric_defaults.items():
        q1, median, q3 = (F.col(name)[i] for i in range(3))
        margin = iqr_multiplier * (q3 - q1)
        bounds.append(
            F.least(q1 - margin, median - defaults.min_margin).alias(f"low_{name}")
        )
        high = (
            F.greatest(q3 + margin, median + defaults.min_margin)
            if math.isfinite(defaults.high)
            else F.lit(defaults.high)
        )
        bounds.append(high.alias(f"high_{name}"))
    return stats_df.filter(F.col("texts") >= min_group_size).select(
        "lang", "script", *bounds
    )


def _word_encoder(vocabulary: Vocabulary) -> Callable[[bytes], bytes]:
    """Return a function that encodes a word as token ids packed into 32-bit integers."""
    encode = vocabulary.encoder()

    @lru_cache(_WORD_CACHE_SIZE)
    def encode_cached(word: bytes) -> bytes:
        return np.array(encode(word), np.int32).tobytes()

    def encode_word(word: bytes) -> bytes:
        if len(word) <= _SEGMENT_CHARS:
            return encode_cached(word)
        text = word.decode(errors="replace")
        segments = (
            text[start : start + _SEGMENT_CHARS]
            for start in range(0, len(text), _SEGMENT_CHARS)
        )
        return b"".join(
            encode_cached.__wrapped__(segment.encode()) for segment in segments
        )

    return encode_word


def _gather_tokens(
    encoded_words: list[bytes], word_ids: np.ndarray, words: Spans
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the encoded distinct words into the full token sequence and return it with per-text offsets."""
    token_counts = (
        np.fromiter(map(len, encoded_words), np.int64, len(encoded_words)) // 4
    )
    word_idx, positions = expand_groups(token_counts[word_ids])
    tokens = np.frombuffer(b"".join(encoded_words), np.int32)[
        group_offsets(token_counts)[word_ids][word_idx] + positions
    ]
    return tokens, group_offsets(token_counts[word_ids])[words.bounds]


def _entropies(
    tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Shannon and collision entropies of each text's tokens, in bits.

    Collision entropy does not drift with text length. A text with no pair of equal tokens is treated as having one.
    """
    sizes = np.diff(offsets)
    keys, counts = np.unique(
        np.repeat(np.arange(len(sizes)) << 32, sizes) | tokens, return_counts=True
    )
    probs = counts / sizes[keys >> 32]
    shannon = np.bincount(keys >> 32, probs * np.log2(1 / probs), len(sizes))
    equal_pairs = np.bincount(keys >> 32, counts * (counts - 1) / 2, len(sizes))
    return shannon, np.log2(
        np.maximum(sizes * (sizes - 1) / 2, 1) / np.maximum(equal_pairs, 1)
    )


def _script_table() -> tuple[np.ndarray, np.ndarray]:
    """Return the script names (None at index 0) and a lookup table from code point to script id.

    A letter's script is the first word of its Unicode name.
    """
    script_ids = {None: 0}
    table = np.zeros(2**16, np.int16)
    for code_point in filter(
        lambda code_point: chr(code_point).isalpha(), range(len(table))
    ):
        script = unicodedata.name(chr(code_point), "other").split()[0].lower()
        table[code_point] = script_ids.setdefault(script, len(script_ids))
    return np.array(list(script_ids), object), table


def _dominant_scripts(
    texts: Texts, script_lookup: np.ndarray, n_scripts: int
) -> np.ndarray:
    code_points = np.frombuffer(
        texts.data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_counts = segment_sums(_UTF8_START_BYTES.take(texts.data), texts.bounds)
    bin_idx = np.repeat(
        np.arange(len(char_counts)) * n_scripts, char_counts
    ) + script_lookup.take(code_points, mode="clip")
    letter_counts = np.bincount(
        bin_idx, minlength=len(char_counts) * n_scripts
    ).reshape(-1, n_scripts)
    letter_counts[:, 0] = 0
    return letter_counts.argmax(axis=1)
