"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

WORDS = [
    "".join(parts)
    for parts in product(("ta", "ri", "mo", "len", "su", "ké", "do", "ban"), repeat=3)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two Words",
    "  leading, and trailing \r\n",
    "no break and\x1cother\x85spaces",
    "ÉCOLE école İstanbul ß 日本語 😀👍🏽 é",
    "nul\x00inside <s> </s> <unk> <0x41> <|endoftext|> <|EndOfText|>",
    "x" * 3_000,
    " " * 47 + "wide" + " " * 31,
]

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "score results row_key row_no text_hash _slice digest kept keep_id node root size draw label term count epoch slot "
    "ids n_tokens licenses fingerprint Target chunk"
).split()


def random_text(seed: int, n_words: int, vocabulary: list[str] = WORDS) -> str:
    """Generate a text of ``n_words`` random words from ``vocabulary``."""
    return " ".join(random.Random(seed).choices(vocabulary, k=n_words))


def corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a corpus DataFrame from ``(doc_id, text)`` rows."""
    return create_df(spark, "doc_id bigint, text string", *rows)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, duplicates, an ID with two texts, and null and extreme IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, random_text(0, 60_000)]))
    duplicate_text = random_text(1, 80)
    rows += [
        (50, duplicate_text),
        (50, duplicate_text),
        (50, random_text(2, 80)),
        (None, duplicate_text),
        (None, random_text(3, 80)),
        (None, random_text(3, 80)),
    ]
    return [*rows, (-(2**63), random_text(4, 80)), (2**63 - 1, random_text(4, 80))]


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add a column for each clashing name, a column whose name needs quoting, and an unhashable map column."""
    extra_columns = {name: F.lit("extra") for name in (*CLASHING_NAMES, "odd.name")}
    return docs.withColumns(
        extra_columns | {"properties": F.create_map(F.lit("key"), F.lit(1))}
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
