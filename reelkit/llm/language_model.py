"""Text scoring with a log-bilinear language model trained on a whole corpus.

Tokens are ASCII-lowercased words, plus one end-of-text token per text. The network predicts a shortlist of the most
frequent tokens and one catch-all symbol. That symbol's probability is distributed over the remaining corpus tokens and
one unknown token, in proportion to their add-one smoothed counts. The model is therefore normalised over the same
vocabulary as its base model, the add-one unigram model.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.llm.batches import TextBytes, flatten_list_array, sum_by_group, map_texts
from reelkit.llm.corpus import doc_id, text_hash, text_or_empty, with_shuffle_key
from reelkit.llm.log_bilinear import LogBilinear
from reelkit.llm.vocabulary import (
    MAX_FREQUENT_TERMS,
    SPLIT_BATCH_BYTES,
    collect_ranked_terms,
    count_terms,
    frequent_terms_filter,
    ranks_in,
    sum_over_terms,
)
from reelkit.sources.scratch import materialize, scratch_scope

_AVERAGING_FAN_IN = 16
_SHARD_WEIGHTS_SCHEMA = "shard bigint, n_tokens bigint, weights binary"


@dataclass(frozen=True)
class LanguageModelConfig:
    """Network size and training hyperparameters.

    The corpus is split into shards of about ``shard_tokens`` tokens, processed in ``waves`` sequential rounds. Each
    shard trains a replica of the network, and the next wave starts from their averaged weights. Every token is used
    once.
    """

    shortlist: int = 16_000
    n_classes: int = 64
    context: int = 3
    width: int = 16
    n_noise: int = 3
    batch_size: int = 2_048
    rate: float = 0.8
    waves: int = 4
    shard_tokens: int = 1_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shortlist >= 1 << 16 or self.width % 2:
            raise ValueError(
                "The shortlist must be shorter than 65,536 tokens, and the width even"
            )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the materialised ``(term, count)`` vocabulary, the shortlist predicate, and the network."""

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    shortlisted: Column
    network: LogBilinear


def fit_language_model(
    docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Build the vocabulary and train on every token of a corpus. The model is independent of input partitioning.

    A null or empty text contributes only an end-of-text token, and duplicate rows are each counted. An empty corpus
    produces a model in which every token is unknown, with probability 1.
    """
    vocabulary = materialize(count_terms(docs, tokens))
    n_tokens, n_distinct = vocabulary.selectExpr(
        "zeroifnull(sum(count))", "count(*)"
    ).first()
    in_shortlist = frequent_terms_filter(vocabulary, config.shortlist)
    shortlist = collect_ranked_terms(vocabulary.filter(in_shortlist))
    smoothed_counts = shortlist["count"].to_numpy() + 1
    total = n_tokens + n_distinct + 1
    unigram = np.append(total - smoothed_counts.sum(), smoothed_counts) / total
    network = LogBilinear.untrained(
        unigram, config.n_classes, config.context, config.width, config.seed
    )

    shards_per_wave = max(math.ceil(n_tokens / (config.waves * config.shard_tokens)), 1)
    with scratch_scope(docs.sparkSession):
        texts = with_shuffle_key(
            materialize(_encode_symbols(docs, shortlist["term"])), config.seed
        )
        texts = texts.select(F.shiftrightunsigned("draw", 1).alias("draw"), "symbols")
        for wave in range(config.waves):
            shards = texts.filter(f"draw % {config.waves} = {wave}")
            shards = shards.withColumn(
                "shard", F.expr(f"draw div {config.waves} % {shards_per_wave}")
            )
            network = _train_wave(
                network, shards, shards_per_wave, config.rate / (wave + 1), config
            )
    return LanguageModel(vocabulary, n_tokens, n_distinct, in_shortlist, network)


def score_texts(
    docs: DataFrame, model: LanguageModel, max_frequent_terms: int = MAX_FREQUENT_TERMS
) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score, perplexity)`` for every row, including duplicates.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` that of the add-one unigram model.
    ``max_frequent_terms`` limits how many terms are looked up without a join.

    A null or empty text has only the end-of-text token, and long texts are not truncated. Null ids are preserved,
    other columns are ignored, and an empty corpus returns no rows.
    """
    network = model.network
    total = model.n_tokens + model.n_distinct + 1
    shortlist_size = len(network.unigram) - 1
    base_log_prob = F.log10((F.zeroifnull("count") + 1) / total)
    term_exprs = {
        "n_tokens": F.lit(1).cast("bigint"),
        "n_known": F.col("count").isNotNull().cast("bigint"),
        "base_score": base_log_prob,
        "shares": F.when(model.shortlisted, 0.0).otherwise(
            base_log_prob - math.log10(network.unigram[0])
        ),
    }

    def score_with_network(ranks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return sum_by_group(
            network.log_probabilities(
                _ranks_to_symbols(ranks, shortlist_size), offsets
            ),
            offsets,
        ) / math.log(10)

    texts_df = docs.select(doc_id(), text_or_empty())
    sums_df = sum_over_terms(
        texts_df,
        tokens,
        model.vocabulary,
        term_exprs,
        score_with_network,
        max(max_frequent_terms, shortlist_size),
    )
    scored_df = sums_df.selectExpr(
        "doc_id", "n_tokens", "n_known", "base_score", "of_ranks + shares AS score"
    )
    return scored_df.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return flattened tokens and per-text offsets. An appended space yields the end-of-text token, an empty string."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    return flatten_list_array(
        pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    )


def _ranks_to_symbols(ranks: np.ndarray, shortlist_size: int) -> np.ndarray:
    """Map frequency ranks to symbol ids, using 0 for every token outside the shortlist."""
    return np.where(ranks < shortlist_size, ranks + 1, 0).astype(np.uint16)


def _encode_symbols(docs: DataFrame, shortlist: pa.ChunkedArray) -> DataFrame:
    """Return ``(doc_id, text_hash, symbols)``, encoding each text as two bytes per token."""

    def encode(texts: pa.Array) -> pa.Array:
        words, offsets = tokens(texts)
        symbols = _ranks_to_symbols(ranks_in(words, shortlist), len(shortlist))
        return pa.array(
            [part.tobytes() for part in np.split(symbols, offsets[1:-1])], pa.binary()
        )

    symbols = map_texts(encode, text_or_empty(), "binary", SPLIT_BATCH_BYTES).alias(
        "symbols"
    )
    return docs.select(doc_id(), text_hash(), symbols)


def _train_wave(
    network: LogBilinear,
    shards: DataFrame,
    n_shards: int,
    learning_rate: float,
    config: LanguageModelConfig,
) -> LogBilinear:
    """Train one replica per shard, then average them, weighted by token count, in a deterministic tree reduction."""

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        packed = TextBytes.of(shard["symbols"].combine_chunks())
        seed = shard["draw"][0].as_py()
        symbols = packed.data.view(np.uint16)
        replica = network.trained(
            symbols,
            packed.bounds // 2,
            learning_rate,
            config.n_noise,
            config.batch_size,
            seed,
        )
        return _build_weights_table(
            shard["shard"][0].as_py(), len(symbols), replica.weights
        )

    weights_df = shards.groupBy("shard").applyInArrow(fit_shard, _SHARD_WEIGHTS_SCHEMA)
    while n_shards > 1:
        weights_df = weights_df.withColumn(
            "team", F.expr(f"shard div {_AVERAGING_FAN_IN}")
        )
        weights_df = weights_df.groupBy("team").applyInArrow(
            _average_weights, _SHARD_WEIGHTS_SCHEMA
        )
        n_shards = math.ceil(n_shards / _AVERAGING_FAN_IN)
    averaged = weights_df.collect()
    return (
        replace(network, weights=np.frombuffer(averaged[0].weights, np.float32))
        if averaged
        else network
    )


def _average_weights(team: pa.Table) -> pa.Table:
    token_counts = team["n_tokens"].to_numpy()
    weighted_sum = 0.0
    for i in np.argsort(team["shard"].to_numpy()):
        weighted_sum += token_counts[i] * np.frombuffer(
            team["weights"][i].as_buffer(), np.float32
        )
    return _build_weights_table(
        team["team"][0].as_py(), token_counts.sum(), weighted_sum / token_counts.sum()
    )


def _build_weights_table(shard: int, n_tokens: int, weights: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "shard": [shard],
            "n_tokens": [n_tokens],
            "weights": [weights.astype(np.float32).tobytes()],
        }
    )
