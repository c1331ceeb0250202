"""Queries that run each operator with its production settings over all documents in a data lake."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.llm.corpus import in_fold, read_benchmark, read_documents, read_labels
from casemart.llm.decontamination import flag_contaminated
from casemart.llm.fertility import apply_quality_rules
from casemart.llm.language_id import fit_language_filters, identify_languages
from casemart.llm.language_model import score_texts, train_language_model
from casemart.llm.licenses import scan_licenses
from casemart.llm.mixing import cycled_weights, plan_mix
from casemart.llm.near_duplicates import group_near_duplicates
from casemart.llm.pii import find_personal_data, fit_span_classifier
from casemart.llm.pii_labelers import HIGH_CONFIDENCE_FORMATS
from casemart.llm.quality_ranking import fit_labels, rank_documents
from casemart.llm.token_counts import PieceAutomaton, count_tokens
from casemart.llm.vocabularies import load_vocabulary

VOCABULARY_FILES = {
    "piece": "piece_bpe_32k.model",
    "byte": "byte_bpe_multi_50k.tiktoken",
}
# Source weights ordered by source name, mix size relative to the corpus, and maximum epochs per source.
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str = VOCABULARY_FILES["piece"],
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's greedy WordPiece tokens using a public vocabulary."""
    automaton = PieceAutomaton.from_vocabulary(
        load_vocabulary(vocabulary, tokenizer_dir)
    )
    return count_tokens(read_documents(spark, data_dir), automaton)


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = 0.3, drop_share: float = 0.1
) -> DataFrame:
    """Score each document's quality with a ranker trained on the labels from four of five folds.

    ``predicted`` thresholds the score at ``min_score``; ``kept`` thresholds strength at its ``drop_share`` quantile.
    """
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    ranked = rank_documents(
        docs,
        fit_labels(docs, read_labels(spark, data_dir).filter(~held_out)),
        drop_share,
    )
    predicted = (F.col("score") >= min_score).cast("int").alias("predicted")
    return ranked.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "strength", "kept"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise licence family mentions (the baseline) and notices per document; ``score`` is the top notice score."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min("mentions.first_word").alias("first_word"),
        F.array_max("mentions.first_word").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "notices.label")).alias("labels"),
        F.zeroifnull(F.array_max("notices.score")).alias("score"),
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    files: Mapping[str, str] = VOCABULARY_FILES,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Mark each document as kept or rejected based on length, repetition and tokenization with public vocabularies."""
    vocabularies = {
        name: load_vocabulary(file, tokenizer_dir) for name, file in files.items()
    }
    results = apply_quality_rules(read_documents(spark, data_dir), vocabularies)
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(*leading_columns, *results.drop(*leading_columns).columns)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at a five-word shingle similarity threshold of 0.75, keeping the lowest id per group."""
    return group_near_duplicates(read_documents(spark, data_dir))


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's personal data as ``kind:start:end``, with counts and a digest of the certain formats."""

    def format_spans(column: str) -> Column:
        return F.array_join(
            F.transform(
                column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("certain", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = read_documents(spark, data_dir)
    findings = find_personal_data(docs, fit_span_classifier(docs))
    return findings.withColumn(
        "certain", F.filter("spans", lambda span: span["certain"])
    ).select(
        "doc_id",
        *map(count_spans, HIGH_CONFIDENCE_FORMATS),
        F.sha2(format_spans("certain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def source_mix(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Plan a weighted source mix; ``taken`` is the number of words sampled from each document, including repeats."""
    docs = read_documents(spark, data_dir)
    plan = plan_mix(docs, cycled_weights(docs, weights), BUDGET_SHARE, MAX_EPOCHS)
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a model trained on six of seven folds and an add-one smoothed unigram baseline."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 7)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two of three folds."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    predictions = identify_languages(docs, fit_language_filters(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
