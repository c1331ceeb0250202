"""From raw documents to a training mix: identify languages, drop near duplicates and leaks, mask, and mix.

Every stage takes a session, the documents that its predecessor kept and the lake's folder, and learns what it needs
from those documents. Columns that a stage does not know pass through it unchanged, whatever they are called, long
texts are processed whole, and no rows give no rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.llm.corpus import read_benchmark, read_documents
from casemart.llm.decontamination import drop_contaminated
from casemart.llm.language_id import fit_language_filters, filter_by_language_score
from casemart.llm.mixing import cycled_weights, mix_documents
from casemart.llm.near_duplicates import drop_near_duplicates
from casemart.llm.pii import fit_span_classifier, mask_personal_data
from casemart.llm.queries import BUDGET_SHARE, MAX_EPOCHS, SOURCE_WEIGHTS
from casemart.workspace import materialize_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages learned from the ``lang`` labels.

    Rows are scored on text alone, so a null ID, null ``lang`` or duplicate row does not cause removal.
    """
    return filter_by_language_score(docs, fit_language_filters(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row of each group of near duplicates or repeated rows: that of the lowest id.

    Null and empty texts are duplicates of nothing, and rows with a null id all stay.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the lake's benchmark, regardless of ID. Null texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mask_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by masks and count ``n_chars`` anew. Every row stays; a null text has a null count."""
    return mask_personal_data(docs, fit_span_classifier(docs)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, returning one row per sampled occurrence, numbered by ``copy``.

    Null is treated as its own source, texts without words are excluded, and a seeded hash breaks ties in length.
    """
    return mix_documents(
        docs, cycled_weights(docs, SOURCE_WEIGHTS), BUDGET_SHARE, MAX_EPOCHS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_texts),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the lake's documents.

    Each stage's output is materialized as Parquet and deleted once the next stage's output has been written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_documents(spark, sf_dir)
        *upstream_stages, (_, stage) = stages
        return materialize_result(
            lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
