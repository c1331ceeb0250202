"""Test unigram scores against reference counts, and the model's held-out performance and normalisation."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from casemart.llm import language_model
from casemart.llm.corpus import read_documents
from casemart.llm.language_model import score_texts, train_language_model
from casemart.llm.maxent import TEMPLATES, MaxEnt
from casemart.llm.queries import language_model_scores
from casemart.llm.texts import mix64
from tests.comparing import assert_same_rows
from tests.llm.documents import index_by_doc_id, make_documents, table, words_of


def assert_unigram_scores(rows, texts, training_ids, column):
    tokens_by_id = {
        doc_id: [*words_of(text, lower=True), None] for doc_id, text in texts.items()
    }
    counts = Counter(token for doc_id in training_ids for token in tokens_by_id[doc_id])
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, tokens in tokens_by_id.items():
        assert (rows[doc_id].n_tokens, rows[doc_id].n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert rows[doc_id][column] == pytest.approx(
            sum(math.log10((counts[t] + 1) / smoothed_total) for t in tokens), rel=1e-10
        )
        assert -math.inf < rows[doc_id].score < 0
    return counts.total()


def test_base_scores_match_reference_counts(spark, mixed_corpus, mixed_texts):
    rows = index_by_doc_id(language_model_scores(spark, mixed_corpus))
    training_ids = {
        doc_id for doc_id in mixed_texts if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    total = assert_unigram_scores(rows, mixed_texts, training_ids, "base_score")
    assert all(
        (row.held_out, row.train_tokens) == (i not in training_ids, total)
        for i, row in rows.items()
    )


def test_scores_with_joined_counts_and_multiple_shards_are_independent_of_partitioning(
    spark, mixed_corpus, mixed_texts
):
    docs = read_documents(spark, mixed_corpus)
    scores, repartitioned_scores = (
        score_texts(
            docs,
            train_language_model(
                df.filter("doc_id % 2 = 0"), shard_tokens=9000, frequent_words=50
            ),
        )
        for df in (docs, docs.repartition(7))
    )
    assert_unigram_scores(
        index_by_doc_id(scores),
        mixed_texts,
        [i for i in mixed_texts if i % 2 == 0],
        "unigram_score",
    )
    assert_same_rows(scores, repartitioned_scores)


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, medium_lake):
    held_out = language_model_scores(spark, medium_lake).filter("held_out").collect()
    assert sum(row.score for row in held_out) > 0.97 * sum(
        row.base_score for row in held_out
    )


def test_skip_gram_features_learn_dependency_at_distance_three(spark):
    rng = random.Random(0)

    def generate_skip_gram_text(shift):
        keys = rng.choices(range(6), k=30)
        return " ".join(
            f"open{key} x{rng.randrange(9)} y{rng.randrange(9)} close{(key + shift) % 6}"
            for key in keys
        )

    model = train_language_model(
        table(spark, make_documents(generate_skip_gram_text(0) for _ in range(600)))
    )
    rows = index_by_doc_id(
        score_texts(
            table(
                spark,
                make_documents(
                    [generate_skip_gram_text(0), generate_skip_gram_text(1)]
                ),
            ),
            model,
        )
    )
    assert rows[0].score > rows[1].score + 30 and rows[
        0
    ].score > -1.25 * 30 * math.log10(6 * 9 * 9)


@pytest.mark.parametrize(
    "frequent_words", [2**19, 4001], ids=["own outcomes", "buckets"]
)
def test_learns_bigrams_for_words_outside_top_4000(spark, frequent_words):
    common = [f"common{i}" for i in range(4000)] * 60
    random.Random(0).shuffle(common)
    texts = [" ".join(common[i : i + 100]) for i in range(0, len(common), 100)]
    # The first words share a suffix, so only the whole word predicts the next one.
    pairs, mismatched_pairs = (
        [f"{i}opening {(i + shift) % 20}closing" for i in range(20)] for shift in (0, 1)
    )
    model = train_language_model(
        table(spark, make_documents(texts + pairs * 40)), frequent_words=frequent_words
    )
    rows = index_by_doc_id(
        score_texts(table(spark, make_documents(pairs + mismatched_pairs)), model)
    )
    assert min(rows[i].score - rows[20 + i].score for i in range(20)) > 0.5


def test_frequent_colliding_and_unknown_word_probabilities_sum_to_one(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "_BUCKET_MASK", 3)
    words = [f"word{i}" for i in range(30)]
    texts = [
        f"{word} {words[i // 2]}" for i, word in enumerate(words) for _ in range(i + 1)
    ]
    model = train_language_model(table(spark, make_documents(texts)), frequent_words=10)
    single_word_texts = [*words, "unseen"]
    rows = index_by_doc_id(
        score_texts(table(spark, make_documents([*single_word_texts, ""])), model)
    )
    _, outcomes, features, _ = model.outcomes.examples(pa.array(single_word_texts))
    eos_probs = np.exp(model.maxent.log_probabilities(features, outcomes))[1::2]
    first_word_mass = sum(
        10 ** rows[i].score / eos_prob for i, eos_prob in enumerate(eos_probs)
    )
    assert first_word_mass + 10 ** rows[len(single_word_texts)].score == pytest.approx(
        1, rel=1e-5
    )


def test_maxent_starts_as_unigram_model_and_stays_normalised():
    rng = np.random.default_rng(0)
    counts = np.arange(700, 0, -1)
    model = MaxEnt.untrained(np.append(counts, 5000), table_bits=16)
    outcomes = np.arange(701)
    context = mix64(np.ones((len(TEMPLATES), len(outcomes)), np.uint64))
    unigram_probs = np.append(counts, 5000) / (counts.sum() + 5000)
    assert np.exp(model.log_probabilities(context, outcomes)) == pytest.approx(
        unigram_probs, rel=1e-4
    )
    train_outcomes = rng.choice(outcomes[::50], 10**5)
    model.learn(
        mix64(
            rng.integers(3, size=(len(TEMPLATES), len(train_outcomes)), dtype=np.uint64)
        ),
        train_outcomes,
    )
    trained_probs = np.exp(model.log_probabilities(context, outcomes))
    assert (
        trained_probs.sum() == pytest.approx(1, rel=1e-4)
        and trained_probs[::50].sum() > 0.9
    )


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = train_language_model(table(spark, []))
    assert score_texts(table(spark, make_documents(["a b"])), model).collect() == [
        (0, 3, 0, 0.0, 0.0)
    ]
