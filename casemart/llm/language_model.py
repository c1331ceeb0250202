"""Training a hashed maximum-entropy language model on a whole corpus, and scoring texts with it.

Tokens are the words between ASCII white space, with A-Z in lower case, and one end per text; they are known by their
64-bit hashes. The model predicts every word from its context. Each frequent word is an outcome of its own. Any other
word is predicted as the bucket of its hash, and words that collide there split it by their add-one counts. Unknown
words are one more outcome. The probabilities therefore sum to 1 over the same words as those of the add-one unigram
model, and the two scores can be compared.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm.maxent import FAN_OUT, TEMPLATES, MaxEnt, precision
from casemart.llm.texts import (
    Spans,
    Texts,
    byte_lengths,
    chunk_slices,
    count_keys,
    expand_groups,
    measure_texts,
    mix64,
    read_bytes,
    segment_sums,
)
from casemart.workspace import materialize

_EOS_HASH = 0
# The previous word's suffix is also a feature, which helps the model generalise to rare and unseen words.
_SUFFIX_BYTES = 3
_BUCKET_MASK = 2**20 - 1
# Gradients are quantised to integer multiples of this value so their sums do not depend on aggregation order.
_GRADIENT_UNIT = 1 / 32
_GRADIENT_COLUMNS = [f"gradient_{branch}" for branch in range(FAN_OUT)]
# Resolution of the log2 count histogram used to select the frequent words.
_STEPS_PER_DOUBLING = 64


@dataclass(frozen=True)
class OutputVocabulary:
    """The model's output classes: ``frequent`` token hashes, hash ``buckets`` for all other tokens, then OOV.

    ``mass`` holds the total add-one smoothed count of each class, in the same order.
    """

    frequent: pd.Index
    buckets: pd.Index
    mass: np.ndarray

    @property
    def unknown(self) -> int:
        """The class index for words not seen in training."""
        return len(self.mass) - 1

    def examples(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each token's hash, class label and features, plus per-text offsets. OOV words may map to a bucket."""
        words = _words(texts)
        tokens = _append_eos(words.hashes(), words)
        offsets = words.bounds + np.arange(len(words.bounds))
        labels = self.frequent.get_indexer(tokens.view(np.int64))
        rare_idx = np.flatnonzero(labels < 0)
        buckets = self.buckets.get_indexer(
            (tokens[rare_idx] & _BUCKET_MASK).astype(np.int32)
        )
        labels[rare_idx] = np.where(
            buckets < 0, self.unknown, len(self.frequent) + buckets
        )
        suffix_lengths = np.minimum(words.ends - words.starts, _SUFFIX_BYTES)
        suffixes = _append_eos(
            read_bytes(words.data, words.ends - suffix_lengths, suffix_lengths), words
        )
        _, positions = expand_groups(np.diff(offsets))
        templates = [
            *((tokens, distances) for distances in TEMPLATES),
            (suffixes, (1,)),
        ]
        features = np.empty((len(templates), len(tokens)), np.uint64)
        for i, (context, distances) in enumerate(templates):
            features[i] = (i + 1) << 56
            for distance in distances:
                features[i] = mix64(
                    features[i]
                    + np.where(
                        positions >= distance, np.roll(context, distance), _EOS_HASH
                    )
                )
        return tokens, labels, features, offsets


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Only ``outcomes`` and ``maxent``, both of bounded size, are sent to tasks.

    The rare word counts in ``other_words`` grow with the corpus, so they stay in a DataFrame and are joined.
    """

    outcomes: OutputVocabulary
    other_words: DataFrame
    maxent: MaxEnt
    tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame,
    n_updates: int = 2,
    shard_tokens: int = 4_000_000,
    table_bits: int = 18,
    frequent_words: int = 2**19,
    seed: int = 0,
) -> LanguageModel:
    """Count all tokens in ``text``, then train for one epoch using distributed gradient updates.

    Texts are hash-partitioned into ``n_updates`` batches, then into shards of about ``shard_tokens`` tokens. All
    shards in a batch start from the same weights, and Spark sums their gradients for each of the ``2**table_bits``
    weight rows. At most ``frequent_words`` counts are collected to the driver, plus one total per rare word bucket.
    The model does not depend on how ``docs`` is partitioned.
    Rows with the same id and text are all counted, but are deduplicated before gradient descent to avoid shard skew.
    """
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    texts_df = docs.select(
        F.make_valid_utf8("text").alias("text"), row_hash.alias("draw")
    )
    counts = materialize(count_keys(texts_df.select("text"), _token_hashes))
    vocabulary, rare_words_df, n_tokens, n_distinct = _split_counts(
        counts, frequent_words
    )
    maxent = MaxEnt.untrained(vocabulary.mass, table_bits)
    n_shards = max(math.ceil(n_tokens / shard_tokens / n_updates), 1)
    for step in range(n_updates):
        maxent = _apply_gradient_update(
            maxent,
            vocabulary,
            texts_df.where(F.pmod(F.xxhash64("draw"), F.lit(n_updates)) == step),
            n_shards,
        )
    return LanguageModel(vocabulary, rare_words_df, maxent, n_tokens, n_distinct)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``unigram_score`` and model ``score`` per row.

    Both scores are log10 probabilities of the full, untruncated text. A null or empty text is a single EOS token.
    A model trained on an empty corpus scores every text 0. Null ids and duplicate rows are preserved, other columns
    are ignored, and empty input yields empty output. Frequent words are scored map-side, so the join has no hot keys.
    """
    vocabulary, maxent = model.outcomes, model.maxent

    def score_batch(texts: pa.Array) -> dict[str, object]:
        tokens, labels, features, offsets = vocabulary.examples(texts)
        scores = maxent.log_probabilities(features, labels) / math.log(10)
        log_mass = np.log10(vocabulary.mass[labels])
        is_frequent = labels < len(vocabulary.frequent)
        rare_idx = np.flatnonzero(~is_frequent & (labels != vocabulary.unknown))
        # Score bucketed words as OOV for now; a correction is added later if the join finds their count.
        oov_scores = maxent.log_probabilities(
            features[:, rare_idx], np.full(len(rare_idx), vocabulary.unknown)
        ) / math.log(10)
        corrections = (scores[rare_idx] - log_mass[rare_idx] - oov_scores).astype(
            np.float32
        )
        scores[rare_idx] = oov_scores
        rare_entries = pa.StructArray.from_arrays(
            [tokens[rare_idx].view(np.int64), corrections], ["key", "gain"]
        )
        return {
            "n_tokens": np.diff(offsets),
            "n_known": segment_sums(is_frequent, offsets),
            "log_counts": segment_sums(log_mass * is_frequent, offsets, float),
            "score": segment_sums(scores, offsets, float),
            "others": pa.ListArray.from_arrays(
                np.searchsorted(rare_idx, offsets), rare_entries
            ),
        }

    schema = (
        "n_tokens bigint, n_known bigint, log_counts double, score double, "
        "others array<struct<key: bigint, gain: float>>"
    )
    scored_df = docs.select(
        "doc_id", measure_texts("text", score_batch, schema).alias("part")
    )
    scored_df = materialize(
        scored_df.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "part.*"
        )
    )
    matched_rare_df = scored_df.select("row", F.inline("others")).join(
        model.other_words, "key"
    )
    # Use decimals so the sums do not depend on aggregation order.
    log_count = F.log10(F.col("count") + 1).cast("decimal(18, 15)")
    rare_totals_df = matched_rare_df.groupBy("row").agg(
        F.count("*").alias("n_rest"),
        F.sum(log_count).alias("log_rest"),
        F.sum(F.col("gain").cast("decimal(18, 9)")).alias("gain"),
    )
    rare_log_counts = F.zeroifnull(F.col("log_rest").cast("double"))
    log_denominator = math.log10(model.tokens + model.distinct_tokens + 1)
    return scored_df.join(rare_totals_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("n_rest")).alias("n_known"),
        (
            F.col("log_counts") + rare_log_counts - F.col("n_tokens") * log_denominator
        ).alias("unigram_score"),
        (
            F.col("score")
            + rare_log_counts
            + F.zeroifnull(F.col("gain").cast("double"))
        ).alias("score"),
    )


def _words(texts: pa.Array) -> Spans:
    return Texts.of(pc.ascii_lower(texts)).runs()


def _append_eos(word_values: np.ndarray, words: Spans) -> np.ndarray:
    return np.insert(word_values, words.bounds[1:], _EOS_HASH)


def _token_hashes(rows: pa.RecordBatch) -> np.ndarray:
    words = _words(rows["text"])
    return _append_eos(words.hashes(), words)


def _split_counts(
    counts: DataFrame, frequent_words: int
) -> tuple[OutputVocabulary, DataFrame, int, int]:
    """Split words into frequent and rare, using a histogram to find the frequency threshold.

    Return the output vocabulary, the rare word counts, and the total and distinct token counts.
    """
    count_bin = F.floor(F.log2("count") * _STEPS_PER_DOUBLING)
    histogram = (
        counts.groupBy(count_bin.alias("step"))
        .agg(F.count("*"), F.sum("count"))
        .collect()
    )
    bins, word_counts, token_counts = (
        np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 3).T
    )
    rare_bins = bins[np.cumsum(word_counts) > frequent_words]
    is_frequent = count_bin > int(rare_bins.max(initial=-1))
    frequent = (
        counts.where(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("key", "ascending")])
    )
    rare_words_df = counts.where(~is_frequent)
    bucket = F.col("key").bitwiseAND(_BUCKET_MASK).cast("int").alias("bucket")
    buckets = (
        rare_words_df.groupBy(bucket)
        .agg(F.sum(F.col("count") + 1).alias("mass"))
        .toArrow()
        .sort_by("bucket")
    )
    mass = np.concatenate(
        [frequent["count"].to_numpy() + 1, buckets["mass"].to_numpy(), [1]]
    )
    vocabulary = OutputVocabulary(
        pd.Index(frequent["key"].to_numpy()),
        pd.Index(buckets["bucket"].to_numpy()),
        mass,
    )
    return vocabulary, rare_words_df, int(token_counts.sum()), int(word_counts.sum())


def _apply_gradient_update(
    maxent: MaxEnt, vocabulary: OutputVocabulary, batch_df: DataFrame, n_shards: int
) -> MaxEnt:
    """Train on each shard independently and merge the precision-weighted updates.

    A shard's gradient for a weight row is its weight delta times its final precision. Dividing the sum by the
    combined precision effectively sums the deltas of rarely updated rows and averages those of frequently updated ones.
    """

    def compute_gradients(shard: pa.Table) -> pa.Table:
        local_model = replace(
            maxent, weights=maxent.weights.copy(), visits=maxent.visits.copy()
        )
        texts = shard["text"]
        order = np.argsort(shard["draw"].to_numpy())
        for chunk in chunk_slices(byte_lengths(texts)[order]):
            shuffled_texts = pa.array(
                [texts[row].as_py() for row in order[chunk]], pa.string()
            )
            _, labels, features, _ = vocabulary.examples(shuffled_texts)
            local_model.learn(features, labels)
        rows = np.flatnonzero(local_model.visits > maxent.visits)
        columns = {"row": rows, "visits": (local_model.visits - maxent.visits)[rows]}
        scale = precision(local_model.visits[rows]) / _GRADIENT_UNIT
        for branch, name in enumerate(_GRADIENT_COLUMNS):
            delta = local_model.weights[rows, branch] - maxent.weights[rows, branch]
            columns[name] = np.rint(delta * scale).astype(np.int32)
        return pa.table(columns)

    schema = ", ".join(
        ["row bigint", "visits bigint", *(f"{name} int" for name in _GRADIENT_COLUMNS)]
    )
    sharded_df = batch_df.withColumn(
        "shard", F.pmod("draw", F.lit(n_shards)).cast("int")
    ).repartitionById(n_shards, "shard")
    gradients_df = (
        sharded_df.distinct().groupBy("shard").applyInArrow(compute_gradients, schema)
    )
    sum_exprs = [F.sum(name).cast("float").alias(name) for name in _GRADIENT_COLUMNS]
    totals = (
        gradients_df.groupBy("row")
        .agg(F.sum("visits").alias("visits"), *sum_exprs)
        .toArrow()
    )
    rows = totals["row"].to_numpy()
    weights = maxent.weights.copy()
    visits = maxent.visits.copy()
    visits[rows] += totals["visits"].to_numpy()
    for branch, name in enumerate(_GRADIENT_COLUMNS):
        weights[rows, branch] += (
            totals[name].to_numpy() * _GRADIENT_UNIT / precision(visits[rows])
        )
    return replace(maxent, weights=weights, visits=visits)
