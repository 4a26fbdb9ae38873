"""Sentiment lexicon lookups for use in text scoring expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelkit.functions.expressions import constant_expr
from reelkit.functions.parsing import is_finite
from reelkit.functions.sentiment import (
    MODIFIER_BOOSTS,
    MODIFIER_FACTORS,
    lowercase_tokens,
)
from reelkit.operators.joins import join_lookup

MAX_INLINE_TOKENS = 50_000
_ENTRY_FIELDS = ("valence", "boost", "factor")


class Lexicon:
    """Looks up words in a ``(token, valence, modifier_kind)`` table.

    A lexicon of up to ``max_shipped`` tokens is inlined in the query plan, so scoring needs no shuffle
    and no join key. A larger lexicon is joined to the words instead, which gives the same scores.
    """

    def __init__(self, table: DataFrame, max_shipped: int = MAX_INLINE_TOKENS) -> None:
        self._entries = table.selectExpr(
            "token",
            "hash(token) AS hash",
            f"if({is_finite('valence')}, valence, NULL) AS valence",
            f"{constant_expr(MODIFIER_BOOSTS, 'map<string, double>')}[modifier_kind] AS boost",
            f"{constant_expr(MODIFIER_FACTORS, 'map<string, double>')}[modifier_kind] AS factor",
        )
        rows = self._entries.take(max_shipped + 1)
        self._shipped = _hashed_lookup_sql(rows) if len(rows) <= max_shipped else None

    def attach(
        self, df: DataFrame, text_column: str, tokens_sql: str
    ) -> tuple[DataFrame, str]:
        """Return ``df`` prepared for lookups, and a SQL expression that looks up any ``word`` among a row's tokens."""
        if self._shipped:
            return df, self._shipped
        keyed = df.withColumn("_text", F.expr(f"sha2({text_column}, 256)"))
        words = keyed.selectExpr(
            "_text", f"explode({lowercase_tokens(tokens_sql)}) AS token"
        ).distinct()
        entries = F.map_from_entries(
            F.collect_list(F.struct("token", F.struct(*_ENTRY_FIELDS)))
        ).alias("_entries")
        entries_by_text = (
            join_lookup(words, self._entries, "token").groupBy("_text").agg(entries)
        )
        return join_lookup(keyed, entries_by_text, "_text", "left"), "_entries[word]"


def _hashed_lookup_sql(rows: list[Row]) -> str:
    """Build a SQL lookup over small hash-bucketed maps, because Spark's map lookup is a linear scan."""
    buckets = [{} for _ in range(len(rows) // 2 + 1)]
    for token, token_hash, *values in rows:
        entry = {
            field: value
            for field, value in zip(_ENTRY_FIELDS, values)
            if value is not None
        }
        buckets[token_hash % len(buckets)][token] = entry
    entry_type = ", ".join(f"{field} double" for field in _ENTRY_FIELDS)
    return f"{constant_expr(buckets, f'array<map<string, struct<{entry_type}>>>')}[pmod(hash(word), {len(buckets)})][word]"
