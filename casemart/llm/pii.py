"""Finding and masking personal data by weak supervision. Texts meet built-in functions only, and are never shuffled.

Labelers vote on candidate spans. Spark counts how often each pattern of votes and traits occurs in the whole corpus;
that table's size depends on the labelers alone. On it, expectation-maximisation estimates each labeler's reliability
from where they agree, and a logistic classifier is trained on the resulting soft labels. The classifier also decides
spans on which every labeler abstains.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.llm.arrays import bind, find_all, prefix_scan
from casemart.llm.logistic_loss import fit_logistic, sigmoid
from casemart.llm.pii_labelers import (
    ANY_CANDIDATE_PATTERN,
    CANDIDATE_PATTERNS,
    HIGH_CONFIDENCE_FORMATS,
    LABELERS,
    SPAN_FEATURES,
)

PII_TYPES = list(CANDIDATE_PATTERNS)

# Prior pseudo-counts for labeler reliability: 16 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
# Keep reliability above chance to prevent label switching, and below 1 so that no labeler is treated as perfect.
_RELIABILITY_RANGE = (0.55, 0.99)
# Prior log-odds that a candidate is PII. Negative, so that tied votes leave the text unmasked.
_PRIOR_LOG_ODDS = -0.5


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic PII classifier with per-labeler ``reliability``, vote weights, and feature weights per PII type."""

    reliability: dict[str, float]
    vote_weights: list[float]
    trait_weights: list[list[float]]

    def log_odds(self, candidate: Column) -> Column:
        """Of a candidate being personal data."""
        feature_weights = F.array(*map(F.lit, self.trait_weights))[candidate["kind_no"]]
        return _dot(candidate["votes"], F.lit(self.vote_weights)) + _dot(
            candidate["traits"], feature_weights
        )

    def spans(self, text: Column) -> Column:
        """The text's personal data by ``start``, then ``kind`` and ``end``; ``certain`` marks the certain formats."""

        def build_span(match: Column, kind_idx: Column, is_predicted: bool) -> Column:
            fields = match["start"], kind_idx, match["end"], F.lit(is_predicted)
            return F.struct(
                *[
                    field.alias(name)
                    for field, name in zip(fields, ("start", "kind_no", "end", "guess"))
                ]
            )

        def match_format(kind: str) -> Column:
            pii_format = HIGH_CONFIDENCE_FORMATS[kind]
            matches = find_all(
                F.when(text.contains(pii_format.sign), text), pii_format.pattern
            )
            valid_matches = F.filter(
                matches, lambda match: pii_format.is_valid(match["value"])
            )
            return F.transform(
                valid_matches,
                lambda match: build_span(match, F.lit(PII_TYPES.index(kind)), False),
            )

        def deduplicate(spans: Column) -> Column:
            return F.filter(
                spans,
                lambda s, i: ~F.get(spans, i - 1).eqNullSafe(
                    s.withField("guess", F.lit(False))
                ),
            )

        accepted = F.filter(
            _candidates(text), lambda candidate: self.log_odds(candidate) > 0
        )
        predicted = F.transform(
            accepted,
            lambda candidate: build_span(candidate, candidate["kind_no"], True),
        )
        return F.transform(
            bind(
                F.sort_array(
                    F.concat(*map(match_format, HIGH_CONFIDENCE_FORMATS), predicted)
                ),
                deduplicate,
            ),
            lambda s: F.struct(
                F.lit(PII_TYPES)[s["kind_no"]].alias("kind"),
                s["start"].alias("start"),
                s["end"].alias("end"),
                (~s["guess"]).alias("certain"),
            ),
        )


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit a classifier on the unlabeled candidates in ``text``. With no candidates, it reduces to a majority vote."""
    candidates = docs.select(F.inline(_candidates(F.col("text"))))
    patterns = sorted(
        candidates.groupBy("kind_no", "votes", "traits").count().collect()
    )
    voted_patterns = [pattern for pattern in patterns if any(pattern["votes"])]
    votes = np.array([pattern["votes"] for pattern in voted_patterns], float).reshape(
        -1, len(LABELERS)
    )
    counts = np.array([pattern["count"] for pattern in voted_patterns], float)
    features = np.zeros((len(voted_patterns), len(PII_TYPES) * len(SPAN_FEATURES)))
    for row, pattern in zip(features, voted_patterns):
        row.reshape(len(PII_TYPES), -1)[pattern["kind_no"]] = pattern["traits"]

    reliability, pii_probs = estimate_reliability(votes, counts)
    # The prior makes the classifier fall back to the label model for labelers or PII types with no data.
    feature_prior = np.tile(
        [_PRIOR_LOG_ODDS * (feature == "any") for feature in SPAN_FEATURES],
        len(PII_TYPES),
    )
    prior = np.concatenate([_logit(reliability), feature_prior])
    weights = fit_logistic(
        np.column_stack([votes, features]), pii_probs, counts, prior=prior
    )
    vote_weights, feature_weights = np.split(weights, [len(LABELERS)])
    by_labeler = dict(zip(LABELERS, reliability.tolist()))
    return SpanClassifier(
        by_labeler,
        vote_weights.tolist(),
        feature_weights.reshape(len(PII_TYPES), -1).tolist(),
    )


def estimate_reliability(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """How often each labeler is right when it votes, and the chance that each pattern of votes is personal data."""
    reliability = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    while True:
        pii_probs = sigmoid(_PRIOR_LOG_ODDS + votes @ _logit(reliability))
        correct_votes = (counts * pii_probs) @ (votes > 0) + (
            counts * (1 - pii_probs)
        ) @ (votes < 0)
        updated = np.clip(
            (correct_votes + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES),
            *_RELIABILITY_RANGE,
        )
        if np.allclose(updated, reliability, rtol=0, atol=1e-6):
            return reliability, pii_probs
        reliability = updated


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` found by ``SpanClassifier.spans`` for each row.

    Offsets are 0-based code points with exclusive ends. Null or empty texts have no spans, and neither text length
    nor span count is limited. Spans of different PII types may overlap. Null ids and duplicate rows are preserved,
    other columns are ignored, and empty input gives empty output.
    """
    return docs.select("doc_id", classifier.spans(F.col("text")).alias("spans"))


def mask_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span in ``text`` with a type placeholder such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged and use the first span's placeholder. Null texts and texts without spans are unchanged.
    """
    text = F.col("text")

    def apply_masks(spans: Column) -> Column:
        return F.when(F.size(spans) > 0, _mask_spans(text, spans)).otherwise(text)

    return docs.withColumn("text", bind(classifier.spans(text), apply_masks))


def _candidates(text: Column) -> Column:
    """Return an array of candidate spans with ``start``, ``end``, ``kind_no``, ``votes`` and ``traits`` (features)."""

    def with_kind(match: Column) -> Column:
        kinds = [
            F.when(match["value"].rlike(f"^(?:{regex})$"), kind)
            for kind, regex in CANDIDATE_PATTERNS.items()
        ]
        return match.withField("kind", F.coalesce(*kinds))

    def featurize(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            (F.array_position(F.lit(PII_TYPES), span["kind"]) - 1)
            .cast("int")
            .alias("kind_no"),
            F.array(*[labeler(span) for labeler in LABELERS.values()]).alias("votes"),
            F.array(
                *[feature(span).cast("int") for feature in SPAN_FEATURES.values()]
            ).alias("traits"),
        )

    spans = F.filter(
        F.transform(find_all(text, ANY_CANDIDATE_PATTERN), with_kind),
        lambda span: span["kind"].isNotNull(),
    )
    return F.transform(spans, featurize)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Mask spans by slicing a UTF-32 copy, since slicing the string would rescan it from the start each time."""

    def build_masked_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips a leading byte order mark, so prepend one to preserve any in the text itself.
            with_bom = F.concat(
                F.lit(b"\x00\x00\xfe\xff"),
                utf32.substr(4 * start + 1, 4 * (end - start)),
            )
            return F.decode(with_bom, "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, i - 1))
            mask = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), mask),
            )

        suffix = slice_text(F.array_max(max_ends), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    running_max = prefix_scan(spans["end"], F.greatest)
    return bind(
        F.encode(text, "UTF-32"),
        lambda utf32: bind(running_max, lambda ends: build_masked_text(utf32, ends)),
    )


def _dot(values: Column, weights: Column) -> Column:
    return F.aggregate(
        F.zip_with(values, weights, lambda a, b: a * b),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
