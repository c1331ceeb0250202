"""A Bradley-Terry quality ranking: document A beats B with probability sigmoid(strength(A) - strength(B)).

Strength is linear in the text features, so it is fitted by minimising logistic loss on the feature differences of
preference pairs. The corpus is then thresholded at a quantile of its document strengths.
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.llm.logistic_loss import fit_logistic
from casemart.llm.repetition import count_repeated_lines, count_repeated_words
from casemart.llm.texts import Texts, measure_texts, segment_sums
from casemart.workspace import materialize

# Byte classes whose relative frequencies are used as features. All remaining bytes form one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t\r",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#*$%&",
    b"|<>[]{}=_/\\",
)
_BYTE_TO_CLASS = np.array(
    [
        next((i for i, members in enumerate(_BYTE_CLASSES, 1) if byte in members), 0)
        for byte in range(256)
    ]
)
# Strengths are rounded to this many decimals, which keeps their histogram small and their quantiles exact.
_DECIMALS = 3


@dataclass(frozen=True)
class Ranker:
    """A linear ranker with strength ``s = (features - centre) @ weights`` and log-odds ``slope * s + intercept``."""

    centre: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def strength(self, text: Column) -> Column:
        """Compute the strength of each text. An average training document has strength 0."""

        def compute_strengths(texts: pa.Array) -> dict[str, np.ndarray]:
            return {
                "strength": np.round(
                    (text_features(texts) - self.centre) @ self.weights, _DECIMALS
                )
            }

        return measure_texts(text, compute_strengths, "strength double")["strength"]

    def score(self, strength: Column) -> Column:
        """Return the probability that a text is high quality or, if fitted only on pairs, beats an average text."""
        return 1 / (1 + F.exp(-(self.slope * strength + self.intercept)))


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, covering length, byte class frequencies, word lengths and repetition."""
    batch = Texts.of(texts)
    words = batch.runs()
    sizes = np.diff(batch.bounds)
    n_classes = len(_BYTE_CLASSES) + 1
    bin_ids = np.repeat(np.arange(len(texts)) * n_classes, sizes) + _BYTE_TO_CLASS.take(
        batch.data
    )
    byte_ratios = (
        np.bincount(bin_ids, minlength=len(texts) * n_classes).reshape(-1, n_classes)
        / sizes[:, None]
    )

    lengths = words.ends - words.starts
    n_words = np.maximum(words.counts(), 1)
    hashes, words_remaining = words.windows(1)
    word_counts = [
        segment_sums(lengths == 1, words.bounds),
        segment_sums((lengths == 2) | (lengths == 3), words.bounds),
        segment_sums(lengths > 20, words.bounds),
        segment_sums(
            (hashes == np.roll(hashes, -1)) & (words_remaining > 1), words.bounds
        ),
        count_repeated_words(words, 1),
        count_repeated_words(words, 3),
        count_repeated_lines(batch, words),
    ]
    ratios = np.column_stack(
        [byte_ratios, np.column_stack(word_counts) / n_words[:, None]]
    )
    return np.column_stack(
        [
            np.log(n_words),
            np.log1p(segment_sums(lengths, words.bounds) / n_words),
            ratios,
            np.sqrt(ratios),
        ]
    )


def fit_preferences(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = 50_000, seed: int = 0
) -> Ranker:
    """Fit a ranker on (``winner``, ``loser``) id pairs, using a seeded sample if there are more than ``max_pairs``.

    Pairs with a null or unknown id are dropped. With no pairs, every text has strength 0.
    """
    pairs = materialize(
        _seeded_sample(preferences.select("winner", "loser").dropna(), max_pairs, seed)
    )
    matched_docs, features = _collect_features(
        docs,
        pairs.select(F.explode(F.array("winner", "loser")).alias("doc_id")).distinct(),
    )
    doc_ids = matched_docs["doc_id"].to_numpy()
    pair_ids = np.column_stack(
        [column.to_numpy() for column in pairs.toArrow().columns]
    )
    winners, losers = np.searchsorted(
        doc_ids, pair_ids[np.isin(pair_ids, doc_ids).all(axis=1)]
    ).T
    return _fit_pairs(features, winners, losers)


def fit_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    pairs_per_doc: int = 3,
    seed: int = 0,
) -> Ranker:
    """Fit a ranker on ``quality`` labels (1 preferred to 0) and calibrate the score as the probability of label 1.

    Uses a seeded sample of at most ``max_labelled`` labelled documents, each paired with ``pairs_per_doc`` of the
    opposite class. Null labels and ids are dropped. Unless both classes are present, every text has strength 0.
    """
    valid_labels = labels.select("doc_id", "quality").filter(
        F.col("quality").isin(0, 1)
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    labelled, features = _collect_features(
        docs, _seeded_sample(valid_labels, max_labelled, seed)
    )
    is_positive = labelled["quality"].to_numpy() == 1
    positives = np.flatnonzero(is_positive)
    negatives = np.flatnonzero(~is_positive)
    n_pairs = (
        pairs_per_doc * len(is_positive) if len(positives) and len(negatives) else 0
    )
    rng = np.random.default_rng(seed)
    ranker = _fit_pairs(
        features,
        *(
            rng.permutation(np.resize(indices, n_pairs))
            for indices in (positives, negatives)
        ),
    )
    strengths = (features - ranker.centre) @ ranker.weights
    slope, intercept = fit_logistic(
        np.column_stack([strengths, np.ones(len(strengths))]), is_positive, penalty=0.1
    )
    return replace(ranker, slope=max(float(slope), 0.0), intercept=float(intercept))


def rank_documents(
    docs: DataFrame, ranker: Ranker, drop_share: float = 0.1
) -> DataFrame:
    """Return ``doc_id``, ``strength``, ``score`` (0 to 1) and ``kept`` per row, based only on the full ``text``.

    A row is kept if its strength is at least the exact ``drop_share`` quantile of all rows, so ties are never split.
    Null text is scored as empty. Null ids and duplicate rows are preserved and count towards the
    quantile. Other columns are ignored, and empty input produces empty output.
    """
    ranked = materialize(
        docs.select("doc_id", ranker.strength(F.col("text")).alias("strength"))
    )
    histogram = ranked.groupBy("strength").count()
    threshold = histogram.agg(
        F.percentile("strength", drop_share, F.col("count"))
    ).first()[0]
    strength = F.col("strength")
    return ranked.withColumns(
        {
            "score": ranker.score(strength),
            "kept": strength >= F.lit(threshold).cast("double"),
        }
    )


def _seeded_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample the ``size`` rows with the lowest seeded hashes, prefiltering so that few rows reach the final task."""
    materialized = materialize(df)
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    is_candidate = row_hash / 2.0**64 + 0.5 <= (2 * size + 100) / max(
        materialized.count(), 1
    )
    return materialized.filter(is_candidate).orderBy(row_hash).limit(size)


def _collect_features(
    docs: DataFrame, sample: DataFrame
) -> tuple[pa.Table, np.ndarray]:
    """Join a bounded sample to ``docs`` and collect the matched rows, sorted by id, with their feature vectors."""

    def extract_features(texts: pa.Array) -> dict[str, list[np.ndarray]]:
        return {"features": list(text_features(texts))}

    features = measure_texts("text", extract_features, "features array<double>")[
        "features"
    ]
    matched_docs = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .withColumn("features", features)
    )
    table = (
        matched_docs.groupBy(*sample.columns)
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    table = table.sort_by([(name, "ascending") for name in sample.columns])
    n_features = text_features(pa.array([""])).shape[1]
    return table, table["features"].combine_chunks().flatten().to_numpy().reshape(
        -1, n_features
    )


def _fit_pairs(features: np.ndarray, winners: np.ndarray, losers: np.ndarray) -> Ranker:
    if not len(winners):
        return Ranker(np.zeros(features.shape[1]), np.zeros(features.shape[1]))
    # Clamp the scale so that a feature with low training variance cannot dominate the strength of an outlier.
    scale = np.maximum(features.std(axis=0), 0.05)
    weights = fit_logistic(
        (features[winners] - features[losers]) / scale, targets=1.0, penalty=3.0
    )
    return Ranker(features.mean(axis=0), weights / scale)
