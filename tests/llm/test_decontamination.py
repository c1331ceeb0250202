"""Test that only verbatim or reparameterised benchmark items are flagged. All questions are synthetic."""

import re

import pytest

from casemart import workspace
from casemart.llm import decontamination
from casemart.llm.decontamination import canonicalise, find_leaks, flag_contaminated
from casemart.llm.queries import benchmark_contamination
from tests.lakes import read_rows
from tests.llm.documents import (
    index_by_doc_id,
    make_document,
    make_documents,
    generate_text,
    table,
)
from tests.plans import get_physical_plan

WORD_PROBLEM_TEMPLATE = "{} carries {} {} of flour to the market where {} buys {} sacks from {}. How much does {} bring back to {}?"
ITEMS = [
    WORD_PROBLEM_TEMPLATE.format("Tom", 12, "kg", "Mary", 3, "Tom", "Tom", "Mary"),
    "Name the longest river of the moon.",
    "1 4 9 16 25 36 49 64 81 100 121 144 169 196",
    "Die Straße am großen Fluss ist heiß und weiß und süß und bloß zu Fuß zu sehen",
    "Yes it is",
    "",
    None,
]
# Each case is (text, expected leak), where the leak is (item_id, reparameterised) or None.
CASES = {
    "verbatim": (ITEMS[0], (0, False)),
    "upper case": (ITEMS[0].upper(), (0, False)),
    "other punctuation": (ITEMS[0].lower().replace(" ", " |\n"), (0, False)),
    "other values": (
        WORD_PROBLEM_TEMPLATE.format(
            "Priya", "1,250.5", "pounds", "Wei", "seven", "Priya", "Priya", "Wei"
        ),
        (0, True),
    ),
    "a word inserted": (ITEMS[0].replace("where", "square where"), (0, False)),
    "a name replaced in three ways": (
        WORD_PROBLEM_TEMPLATE.format("Ann", 12, "kg", "Bo", 3, "Cy", "Dee", "Eve"),
        None,
    ),
    "twelve tokens": (" ".join(ITEMS[0].split()[:12]), None),
    "thirteen tokens": (" ".join(ITEMS[0].split()[:13]), (0, False)),
    "short item": (ITEMS[1], (1, False)),
    "most of a short item": ("Name the longest river of the", None),
    "the same numbers": (ITEMS[2], (2, False)),
    "any other numbers": (" ".join(map(str, range(50))), None),
    "sharp s in capitals": (ITEMS[3].upper(), (3, False)),
    "trivial item": (ITEMS[4], None),
}


@pytest.fixture(scope="module")
def inputs(spark):
    texts = [
        f"{generate_text(30, i)} {text} {generate_text(30, -i)}"
        for i, (text, _) in enumerate(CASES.values())
    ]
    items = [{"item_id": i, "text": text} for i, text in enumerate(ITEMS)]
    return table(spark, make_documents(texts)), table(spark, items * 2, "benchmark")


@pytest.mark.parametrize("broadcast_bytes", [workspace.BROADCAST_BYTES, 0])
def test_flags_leaks_without_false_positives(
    inputs, monkeypatch, like_a_cluster, broadcast_bytes
):
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", broadcast_bytes)
    rows = index_by_doc_id(flag_contaminated(*inputs))
    leaks = {
        i: (row.item_id, row.reparameterised)
        for i, row in rows.items()
        if row.contaminated
    }
    actual = {name: leaks.get(i) for i, name in enumerate(CASES)}
    assert actual == {name: leak for name, (_, leak) in CASES.items()}
    assert (rows[0].n_items, rows[0].coverage, rows[0].first_token) == (1, 1.0, 30)


@pytest.mark.parametrize("stock_items", [16, 0])
def test_detects_reparameterised_questions_with_many_slots(
    spark, monkeypatch, stock_items
):
    monkeypatch.setattr(decontamination, "_STOCK_ITEMS", stock_items)
    race_template = (
        "Tom runs {} km in {} minutes and Mary runs {} km in {} minutes. Who is faster?"
    )
    numbers, other_numbers = (
        ", ".join(map(str, range(start, start + 20))) for start in (100, 300)
    )
    questions = [
        race_template.format(5, 20, 3, 15),
        f"Find the mean of {numbers}",
        f"{numbers} and 7",
    ]
    # Each case is (text, expected leak), where the leak is (item_id, matched_tokens, reparameterised) or None.
    cases = [
        (race_template.format(8, 30, 4, 25), (0, 18, True)),
        (questions[0].title(), (0, 16, False)),
        (f"Find the mean of {other_numbers}", (1, 24, True)),
        (
            f"Find the mean of 1, 2, 3, 4 {generate_text(5)} {other_numbers}",
            (1, 19, True),
        ),
        (f"Find the mean of 1, 2, 3, 4 {generate_text(20)} {other_numbers}", None),
        (f"{other_numbers} and 9", None),
    ]
    items = table(
        spark,
        [{"item_id": i, "text": text} for i, text in enumerate(questions)],
        "benchmark",
    )
    docs = table(
        spark,
        make_documents(
            f"{generate_text(30, 1)} {text} {generate_text(30, 2)}" for text, _ in cases
        ),
    )
    actual = (
        find_leaks(docs, items)
        .select("doc_id", "item_id", "matched_tokens", "reparameterised")
        .collect()
    )
    assert sorted(actual) == [(i, *leak) for i, (_, leak) in enumerate(cases) if leak]


def test_template_has_typed_slots(spark):
    docs = table(spark, make_documents(["Then Zoë ran 3.5km in TWO hours for $20."]))
    template = "then <name> ran <number> <unit> in <number> <unit> for <unit> <number>"
    assert canonicalise(docs, []).first().template == template.split()


def test_breaks_ties_by_lowest_item_id(spark):
    items = table(
        spark, [{"item_id": i, "text": ITEMS[1]} for i in (7, 5)], "benchmark"
    )
    row = flag_contaminated(table(spark, make_documents([ITEMS[1]])), items).first()
    assert (row.n_items, row.item_id) == (2, 5)


def test_boilerplate_counts_towards_leaks_without_making_clean_documents_candidates(
    spark, monkeypatch
):
    prefix = "which of the following statements is true of the given"
    instruction = generate_text(14, 500)
    texts = [f"{prefix} {generate_text(6, i)}" for i in range(40)] + [
        f"{instruction} {generate_text(6, i)}" for i in range(40, 60)
    ]
    items = table(
        spark,
        [{"item_id": i, "text": text} for i, text in enumerate(texts)],
        "benchmark",
    )
    clean = [
        make_document(100 + i, f"{prefix} puzzle {generate_text(20, 100 + i)}")
        for i in range(30)
    ]
    truncated = [
        make_document(n_words, " ".join(texts[5].split()[:n_words]))
        for n_words in (12, 13)
    ]
    docs = table(
        spark,
        [
            *clean,
            *truncated,
            make_document(None, texts[3]),
            make_document(1, instruction),
        ],
    )
    candidate_ids = set()
    original_alignments = decontamination._alignments

    def record_candidates(matches):
        candidate_ids.update(row.doc_id for row in matches.collect())
        return original_alignments(matches)

    monkeypatch.setattr(decontamination, "_alignments", record_candidates)
    rows = index_by_doc_id(flag_contaminated(docs, items))
    leaks = {
        i: (row.item_id, row.n_items, row.matched_tokens)
        for i, row in rows.items()
        if row.contaminated
    }
    assert leaks == {None: (3, 1, 16), 13: (5, 1, 13), 1: (40, 20, 14)}
    assert candidate_ids == {None, 1, 12, 13}


def test_flags_match_naive_13_gram_search(spark, mixed_corpus, mixed_texts):
    def extract_ngrams(text):
        words = re.findall(r"\w+", (text or "").casefold())
        return set(zip(*(words[i:] for i in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in read_rows(mixed_corpus, "benchmark"))
    )
    expected = {
        doc_id: bool(extract_ngrams(text) & benchmark_ngrams)
        for doc_id, text in mixed_texts.items()
    }
    assert (
        dict(
            benchmark_contamination(spark, mixed_corpus)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )
    assert sum(expected.values()) > 1


def test_search_plan_has_no_python_udfs_or_cross_joins(inputs):
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop",
        get_physical_plan(find_leaks(*inputs)),
    )
