"""Exact token counts without encoding full documents.

Pieces never cross pre-token boundaries, and a corpus has far fewer distinct pre-tokens than total occurrences.
Pieces are therefore counted once per distinct pre-token, joined to each document's pre-token frequencies, and summed.
Counts can differ from the library's only for unigram models, when segmentations of different lengths tie within
rounding error.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm.batches import flatten_list_array, map_texts
from reelkit.llm.corpus import doc_id, text_or_empty
from reelkit.llm.pieces import PieceModel, read_tokenizer_file
from reelkit.llm.vocabulary import MAX_FREQUENT_TERMS, count_terms, sum_over_terms
from reelkit.sources.scratch import materialize


@dataclass(frozen=True)
class SentencePieceCounter:
    """Token counter for a ``sentencepiece`` model."""

    model: PieceModel

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of pre-tokens in text order and per-text offsets."""
        return self.model.cut(self.model.normalise(texts.to_pylist()))

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Count the pieces in each pre-token."""
        return pa.array(map(len, self.model.encode(pre_tokens.to_pylist())), pa.int64())


@dataclass(frozen=True)
class TokenizersCounter:
    """Token counter built from the contents of a Hugging Face ``tokenizers`` JSON file."""

    content: bytes

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of pre-tokens in text order and per-text offsets. Added tokens become empty strings."""
        return flatten_list_array(
            pa.array(
                [list(self._split(text)) for text in texts.to_pylist()],
                pa.list_(pa.string()),
            )
        )

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Count the pieces in each pre-token."""
        tokenize = self._tokenizer.model.tokenize
        return pa.array(
            [len(tokenize(word)) if word else 1 for word in pre_tokens.to_pylist()],
            pa.int64(),
        )

    def _split(self, text: str, normalised: bool = False) -> Iterator[str]:
        """Yield pre-tokens, matching added tokens before or after normalisation based on their ``normalized`` flag."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        for index, part in enumerate(self._added_tokens[normalised].split(text)):
            if index:
                yield ""
            if part and not normalised:
                yield from self._split(
                    normalizer.normalize_str(part) if normalizer else part,
                    normalised=True,
                )
            elif part:
                yield from (
                    (word for word, _ in pre_tokenizer.pre_tokenize_str(part))
                    if pre_tokenizer
                    else [part]
                )

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_buffer(self.content)

    @cached_property
    def _added_tokens(self) -> dict[bool, re.Pattern]:
        patterns = {False: ["(?!)"], True: ["(?!)"]}
        for token in sorted(
            self._tokenizer.get_added_tokens_decoder().values(),
            key=lambda token: -len(token.content),
        ):
            pattern = (
                rf"(?<!\w){re.escape(token.content)}(?!\w)"
                if token.single_word
                else re.escape(token.content)
            )
            patterns[token.normalized].append(
                r"\s*" * token.lstrip + pattern + r"\s*" * token.rstrip
            )
        return {
            normalised: re.compile("|".join(alternatives))
            for normalised, alternatives in patterns.items()
        }


def load_counter(
    name: str, tokenizer_dir: str | None = None
) -> SentencePieceCounter | TokenizersCounter:
    """Load a token counter from a ``.model`` or ``.json`` file. See ``read_tokenizer_file`` for path resolution."""
    if name.endswith(".model"):
        return SentencePieceCounter(
            PieceModel(read_tokenizer_file(name, tokenizer_dir))
        )
    if name.endswith(".json"):
        return TokenizersCounter(read_tokenizer_file(name, tokenizer_dir))
    raise ValueError(f"Expected a .model or .json tokenizer file, not {name}")


def count_tokens(
    docs: DataFrame,
    counter: SentencePieceCounter | TokenizersCounter,
    frequent_terms: int = MAX_FREQUENT_TERMS,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` per row, including duplicates. Both counts are 0 for null or empty text.

    BOS, EOS and padding tokens are not counted, and texts are not truncated. ``frequent_terms`` limits how many
    pre-tokens are joined without a shuffle. Null ids are preserved, other columns are ignored, and an empty corpus
    returns no rows.
    """
    pre_tokens = count_terms(docs, counter.pre_tokens)
    piece_counts = materialize(
        pre_tokens.withColumn(
            "n_pieces", map_texts(counter.count_pieces, F.col("term"), "bigint")
        )
    )
    df = docs.select(
        doc_id(),
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        text_or_empty(),
    )
    value_cols = {"n_tokens": F.col("n_pieces")}
    return sum_over_terms(
        df, counter.pre_tokens, piece_counts, value_cols, frequent_terms=frequent_terms
    )
