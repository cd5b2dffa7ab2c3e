"""Synthetic test corpus. All words, addresses, numbers and credentials in this directory are fictitious."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import create_dataframe

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing wh".split(),
    "de": "ch sch ei ung keit ge be ü ö ß ver tz".split(),
    "ru": "ст но ов ра ко ли ени ый ая ж".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 + 3",
    "İ ǅ ß\N{NO-BREAK SPACE}É 🎬 映画\x00end\x1f",
    "y" * 3000,
]
# Output and intermediate column names that may collide with input columns.
CONFLICTING_COLUMN_NAMES = "score count word rare spans secrets lang_pred token seed place start ids rank row key rest before".split()


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to test for name collisions."""
    return (
        create_dataframe(spark, rows, schema)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
    )


def with_null_and_duplicate_ids(texts: dict[int, str | None]) -> list[tuple]:
    """Return the texts as rows, plus rows to be ignored: a null id, an exact duplicate and a null-text duplicate."""
    doc_id = next(doc_id for doc_id, text in texts.items() if text)
    return [
        *texts.items(),
        (None, texts[doc_id]),
        (doc_id, texts[doc_id]),
        (doc_id, None),
    ]
