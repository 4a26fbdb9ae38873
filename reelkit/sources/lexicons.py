"""Reader that loads a sentiment lexicon as ``(token, valence, modifier_kind)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.functions.expressions import constant_expr
from reelkit.functions.parsing import to_number

# Common English modifiers, for word lists that only provide valence scores.
ENGLISH_MODIFIERS = {
    "booster": """
        absolutely amazingly awfully completely considerably deeply enormously entirely especially exceptionally
        extremely fully greatly highly hugely incredibly intensely more most particularly purely quite really
        remarkably so substantially thoroughly totally tremendously truly unbelievably unusually utterly very
    """,
    "dampener": "almost barely faintly hardly less little marginally mildly partly scarcely slightly somewhat",
    "negator": """
        ain't aren't can't cannot couldn't didn't doesn't don't hadn't hasn't haven't isn't neither never no none
        nor not nothing nowhere rarely seldom shouldn't wasn't weren't without won't wouldn't
    """,
}


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a lexicon in the common ``word<TAB>valence`` format and add English modifiers.

    Extra columns and lines without a valence are ignored. Tokens are lowercased and duplicates are averaged.
    """
    valences_df = (
        spark.read.text(path)
        .selectExpr(r"split(value, '\t') AS fields")
        .select(
            F.expr("lower(fields[0]) AS token"),
            to_number("get(fields, 1)").alias("valence"),
        )
        .filter("valence IS NOT NULL")
        .groupBy("token")
        .agg(F.avg("valence").alias("valence"))
    )
    kinds = {
        word: kind
        for kind, words in ENGLISH_MODIFIERS.items()
        for word in words.split()
    }
    modifiers_df = spark.sql(
        f"SELECT explode({constant_expr(kinds, 'map<string, string>')}) AS (token, modifier_kind)"
    )
    return valences_df.join(modifiers_df, "token", "full")
