"""Small test corpora and helpers for building them. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.lakes import add_file

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es or nt ea ing ly wh".split(),
    "de": "en er ch sch ung ein ie ge ver ber keit ü ä ö ß tz pf".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ая ть же".split(),
}


def generate_text(n_words: int, seed: int = 0, lang: str = "en") -> str:
    """Generate synthetic lowercase words in the given language, without punctuation."""
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def words_of(text: str | None, lower: bool = False) -> list[str]:
    """Split the text on ASCII whitespace, optionally lowercasing A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text) if lower else text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    """Build a row of the documents table."""
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text or ""),
    }


def make_documents(texts: Iterable[str | None]) -> list[dict]:
    """Build one document per text, with sequential IDs starting at 0."""
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def table(
    spark: SparkSession, rows: Sequence[dict], name: str = "documents"
) -> DataFrame:
    """Create a DataFrame from rows using the named corpus table's schema."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[name]))


def write_corpus(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write the three corpus tables to a lake, two files each. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        for file_index in (0, 1):
            add_file(
                data_dir,
                name,
                pa.Table.from_pylist(list(tables.get(name, []))[file_index::2], schema),
            )
    return str(data_dir)


def index_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``."""
    return {row["doc_id"]: row for row in df.collect()}


LEAKED_ITEM = generate_text(20, seed=900)
# Null and empty texts, all kinds of whitespace, non-ASCII characters, and very long texts and words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "...",
    "One",
    "ONE",
    "no break \x00 nul\x1cfile İstanbul ÉTÉ été \U0001f30b\U0001f30b ﻿",
    "a b c\na b c\n\n \n \na b c\r\n# $ % & * | < >",
    "x" * 200_000,
    f"{generate_text(30_000, seed=901)} {LEAKED_ITEM} Released under the MIT License by kim@example.org",
]


def make_edge_case_documents() -> list[dict]:
    """Build regular and ``EDGE_CASE_TEXTS`` documents with unique IDs and some null languages and sources."""
    rows = [make_document(-i, text) for i, text in enumerate(EDGE_CASE_TEXTS, 1)]
    for i in range(40):
        lang = ("en", "de")[i % 2]
        source = ("web", "Books", None, "é", "\U0001f30b", "Ｚ")[i % 6]
        rows.append(
            make_document(
                i,
                generate_text(60 + i % 3, i, lang),
                None if i % 9 == 0 else lang,
                source,
            )
        )
    return rows
