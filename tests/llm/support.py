"""Synthetic test data and pure Python reference implementations of the operators' shared definitions."""

from __future__ import annotations

import random
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tests.support.compare import collect_rows
from tillwise.functions.literals import create_literal_df

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "count",
    "size",
    "digest",
    "version",
    "chosen_id",
    "shard",
    "start",
    "kept",
    "target",
    "_salt",
    "axis0",
)
VOCABULARY = [
    "".join(parts)
    for parts in product("bdfgklmnprst", "aeiouéß", ("", "n", "stration"))
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of synthetic words with Zipf-distributed frequencies."""
    weights = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]
    return " ".join(random.Random(seed).choices(VOCABULARY, weights, k=num_words))


def edge_case_texts() -> dict[int, str | None]:
    """Return null, empty, blank, short, duplicate, non-ASCII and very long texts, keyed by negative and positive ids."""
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "two\x0bwords",
        "É é 😀 漢",
        "x" * 70_000,
        generate_text(-1, 30_000),
    ]
    return dict(zip([-(2**62), *range(-7, 0), 2**62], texts, strict=True))


def table(
    spark: SparkSession, texts: dict[int, str | None], untidy: bool = True
) -> DataFrame:
    """Create a documents DataFrame with several partitions.

    ``untidy`` adds conflicting column names, duplicate ids and a null id, none of which should affect results.
    """
    rows = [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in texts.items()
    ]
    if untidy and rows:
        rows += [
            rows[0],
            rows[-1],
            (rows[-1][0], None, None, None, None),
            (None, *rows[-1][1:]),
        ]
    docs = create_literal_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)
    return docs.selectExpr(
        "*", *[f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES if untidy]
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = collect_rows(df)
    rows_by_id = {row.pop(key): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def get_shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def get_ngrams(text: str | None, order: int) -> list[tuple]:
    """Return the n-gram ending at each token, with up to ``order - 1`` tokens of context."""
    tokens = ["start", *split_words(text), "end"]
    return [
        tuple(tokens[max(end - order, 0) : end]) for end in range(2, len(tokens) + 1)
    ]


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique out-of-vocabulary words."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)
