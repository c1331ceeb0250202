"""Test licence mentions against a naive search, and notice detection against hand-labelled cases."""

import re

from casemart.llm.license_notices import FAMILY_PHRASES, standard_notices
from casemart.llm.licenses import scan_licenses
from casemart.llm.queries import license_findings
from tests.llm.documents import (
    ascii_lower,
    index_by_doc_id,
    make_documents,
    generate_text,
    table,
    write_corpus,
)

MIT_GRANT_TEXT = next(
    notice.text
    for notice in standard_notices()
    if notice.text.startswith("Permission is")
)
CASES = [
    (MIT_GRANT_TEXT.upper().replace(" ", "\n * "), ["mit"]),
    (
        MIT_GRANT_TEXT.replace("any person", "any natural or legal person").replace(
            "associated ", ""
        ),
        ["mit"],
    ),
    (MIT_GRANT_TEXT.replace("without restriction", "with this restriction"), []),
    (" ".join(sorted(MIT_GRANT_TEXT.split())), []),
    ("is hereby granted, free of charge, without restriction", []),
    ("GNU General Public License, version 2", ["gpl-2.0"]),
    ("GNU Lesser General Public License, version 3", ["lgpl-3.0"]),
    ("CC BY-NC-SA 4.0. All rights reserved.", ["cc-by-nc-sa-4.0", "rights-reserved"]),
    ("All rights reserved. " * 3000, ["rights-reserved"] * 3000),
    ("Not all the rights are reserved", []),
]


def test_notice_match_requires_word_order_and_key_phrases(spark):
    rows = index_by_doc_id(
        scan_licenses(table(spark, make_documents(text for text, _ in CASES)))
    )
    assert [
        [notice.label for notice in rows[i].notices] for i in range(len(CASES))
    ] == [labels for _, labels in CASES]
    assert 0.7 < rows[1].notices[0].score < 1 == rows[0].notices[0].score


def test_detects_every_standard_notice_at_correct_offsets(spark):
    notices = standard_notices()
    rows = index_by_doc_id(
        scan_licenses(
            table(
                spark,
                make_documents(
                    f"{generate_text(9)} {notice.text} {generate_text(4)}"
                    for notice in notices
                ),
            )
        )
    )
    for i, notice in enumerate(notices):
        assert rows[i].notices == [(notice.label, 9, rows[i].n_words - 5, 1.0)]


def test_mentions_match_naive_search(spark, mixed_texts, tmp_path):
    edge_cases = [
        "ends in cc",
        "ends in MIT",
        "by, license",
        "License",
        "cc_by cc-BY cc byé MIT\x00license",
        "ſ cc by",
    ]
    texts = [*edge_cases, *mixed_texts.values()]
    rows = index_by_doc_id(
        license_findings(spark, write_corpus(tmp_path, documents=make_documents(texts)))
    )
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        hits = {}
        for phrase, label in FAMILY_PHRASES.items():
            hits |= {
                i: label
                for i in range(len(words))
                if words[i : i + phrase.count(" ") + 1] == phrase.split()
            }
        base_labels = sorted(set(hits.values()))
        row = rows[doc_id]
        assert row[1:6] == (
            len(words),
            len(hits),
            min(hits, default=None),
            max(hits, default=None),
            ",".join(base_labels),
        )
        labels = row.labels.split(",")
        assert labels == sorted({*labels, *base_labels}) and 0 <= row.score <= 1
