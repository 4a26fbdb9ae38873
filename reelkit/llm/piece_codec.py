"""SentencePiece encoding and decoding with the ``tokenizers`` library, verified against ``sentencepiece`` itself.

The normaliser, the space marker, the scored vocabulary and byte fallback are rebuilt from the model's protocol buffer.
Each batch of texts is normalised and split into pre-tokens, and the distinct ones are encoded on multiple threads.
This bounds memory use for long texts, and makes it cheap enough to verify every text rather than a sample.
"""

from __future__ import annotations

import operator
import os
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import decoders, models, normalizers, pre_tokenizers

from reelkit.llm.batches import (
    to_list_array,
    to_struct_array,
    flatten_list_array,
    sum_by_group,
    map_texts,
    iter_group_slices,
    iter_text_slices,
)
from reelkit.llm.corpus import text_or_empty, with_struct_fields
from reelkit.llm.pieces import (
    SPACE_MARKER,
    PieceModel,
    model_format,
    read_tokenizer_file,
)

_ENCODING_BATCH_BYTES = 900_000
_NORMALISED_AT_ONCE = 1 << 17
_DECODED_AT_ONCE = 1 << 16
_REMEMBERED_BYTES = 6 << 20
_BETWEEN_LETTERS = re.compile("(?<=[A-Za-z])(?=[A-Za-z])")
_ENCODED_SCHEMA = pa.schema(
    {"pre_token": pa.string(), "ids": pa.list_(pa.int32()), "differs": pa.bool_()}
)


@dataclass(frozen=True)
class PieceCodec:
    """An encoder and decoder for a SentencePiece model, using up to ``threads`` threads per task."""

    model: PieceModel
    threads: int = 2

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids and token count, with the ``sentencepiece`` parity and round-trip checks."""
        raw_texts = texts.to_pylist()
        normalised = pa.array(map(self._normalise, raw_texts), pa.string())
        pre_tokens, offsets = self.model.cut(normalised)
        dict_encoded = pre_tokens.dictionary_encode()
        piece_ids, mismatches = self._encode_distinct(dict_encoded.dictionary)
        flat_ids, piece_offsets = flatten_list_array(
            piece_ids.take(dict_encoded.indices)
        )
        ids = to_list_array(flat_ids, piece_offsets[offsets])
        spec = self._definition.trainer_spec
        if spec.model_type == spec.BPE:
            same_text = pc.equal(
                pc.replace_substring(normalised, " ", SPACE_MARKER),
                self.model.normalise(raw_texts),
            )
            parity = pc.and_(
                same_text,
                ~sum_by_group(mismatches[dict_encoded.indices.to_numpy()], offsets),
            )
        else:
            # Rounding of the cumulative score breaks ties between segmentations, so parity needs the whole text.
            parity = np.array(
                [
                    np.array_equal(row.values, self.model.encode_whole(text))
                    for row, text in zip(ids, raw_texts)
                ]
            )
        round_trip = pc.equal(self.decode(ids), texts)
        return to_struct_array(
            ids=ids,
            n_tokens=np.diff(piece_offsets[offsets]),
            parity=parity,
            round_trip=round_trip,
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Long lists are decoded in chunks split at character boundaries."""
        flat_ids, offsets = flatten_list_array(ids)
        values = flat_ids.fill_null(-1).to_numpy()
        is_printable = np.isin(values, self._printable_ids, kind="table")
        values, offsets = values[is_printable], offsets - np.searchsorted(
            np.flatnonzero(~is_printable), offsets
        )
        character_starts = np.flatnonzero(
            np.isin(values, self._continuation_ids, kind="table", invert=True)
        )
        chunk_offsets = np.union1d(offsets, character_starts[::_DECODED_AT_ONCE])
        chunks = []
        for batch in iter_group_slices(chunk_offsets, _DECODED_AT_ONCE):
            batch_ids = [
                values[start:end].tolist()
                for start, end in pairwise(chunk_offsets[batch.start : batch.stop + 1])
            ]
            chunks += self._tokenizer.decode_batch(batch_ids, skip_special_tokens=False)
        texts = pc.binary_join(
            to_list_array(
                pa.array(chunks, pa.string()), np.searchsorted(chunk_offsets, offsets)
            ),
            "",
        )
        if self._definition.normalizer_spec.add_dummy_prefix:
            texts = pc.replace_substring_regex(
                texts, f"^{SPACE_MARKER}", "", max_replacements=1
            )
        spec = self._definition.trainer_spec
        texts = pc.replace_substring(
            texts, self._tokenizer.id_to_token(spec.unk_id), spec.unk_surface
        )
        return pc.replace_substring(texts, SPACE_MARKER, " ")

    def _normalise(self, text: str) -> str:
        """Normalise text in chunks, splitting between two ASCII letters, where no normalisation rule applies."""
        offsets = [0]
        while boundary := _BETWEEN_LETTERS.search(
            text, offsets[-1] + _NORMALISED_AT_ONCE
        ):
            offsets.append(boundary.start())
        first, *rest = (
            self._normaliser.normalize_str(text[start:end])
            for start, end in pairwise([*offsets, None])
        )
        return first + "".join(chunk.removeprefix(" ") for chunk in rest)

    def _encode_distinct(self, pre_tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each pre-token's ids, and whether they differ from those of ``sentencepiece``.

        Each task caches its results until the cache is full, with no eviction.
        """
        cache = pa.concat_tables(self._remembered)
        indices = pc.index_in(cache["pre_token"], pre_tokens)
        tables = [cache.filter(indices.is_valid())]
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(pre_tokens)), hit_indices)
        uncached = pre_tokens.take(miss_indices)
        for batch in iter_text_slices(uncached):
            words = uncached[batch].to_numpy(zero_copy_only=False).tolist()
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    words, add_special_tokens=False
                )
            ]
            mismatches = list(map(operator.ne, ids, self.model.encode(words)))
            tables.append(
                pa.table([uncached[batch], ids, mismatches], schema=_ENCODED_SCHEMA)
            )
        if cache.nbytes < _REMEMBERED_BYTES:
            self._remembered.extend(tables[1:])
        encoded = pa.concat_tables(tables).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )
        return encoded["ids"].combine_chunks(), encoded["differs"].to_numpy()

    @cached_property
    def _remembered(self) -> list[pa.Table]:
        return [_ENCODED_SCHEMA.empty_table()]

    @cached_property
    def _definition(self) -> model_format.ModelProto:
        return self.model.definition()

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        os.environ.setdefault("RAYON_NUM_THREADS", str(self.threads))
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        return rebuild_tokenizer(self._definition)

    @cached_property
    def _normaliser(self) -> normalizers.Normalizer:
        return rebuild_normaliser(self._definition)

    @cached_property
    def _printable_ids(self) -> np.ndarray:
        return np.flatnonzero(
            [piece.type != piece.CONTROL for piece in self._definition.pieces]
        )

    @cached_property
    def _continuation_ids(self) -> np.ndarray:
        return np.flatnonzero(
            [
                p.type == p.BYTE and "<0x80>" <= p.piece <= "<0xBF>"
                for p in self._definition.pieces
            ]
        )


def load_codec(name: str, directory: str | None = None, threads: int = 2) -> PieceCodec:
    """Load a codec from a ``.model`` file, resolved by ``read_tokenizer_file``."""
    return PieceCodec(PieceModel(read_tokenizer_file(name, directory)), threads)


def encode_documents(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Add ``ids`` (without BOS or EOS tokens), ``n_tokens``, and the validation flags ``parity`` and ``round_trip``.

    ``parity`` is false where ``sentencepiece`` returns different ids: it may break a tie between unigram segmentations
    differently, or apply a character map differently to a combining mark.
    ``round_trip`` is false where the model itself is lossy, such as for normalised whitespace or a literal space
    marker. Null and empty texts have no ids, and long texts are never truncated. Duplicate rows and other columns are
    preserved, but columns that share a name with an output are overwritten. An empty corpus returns no rows.
    """
    output_schema = (
        "ids array<int>, n_tokens bigint, parity boolean, round_trip boolean"
    )
    return with_struct_fields(
        docs,
        map_texts(codec.encode, text_or_empty(), output_schema, _ENCODING_BATCH_BYTES),
    )


def decode_documents(encoded_docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Add ``text``, decoded from ``ids``. Control, null and out-of-range ids are skipped; null lists give ``""``."""

    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return encoded_docs.withColumn(
        "text", F.arrow_udf(decode, "string")(F.col("ids").cast("array<bigint>"))
    )


def rebuild_normaliser(model: model_format.ModelProto) -> normalizers.Normalizer:
    """Build a normaliser from the model's character map, whitespace handling and dummy prefix setting."""
    spec, steps = model.normalizer_spec, []
    if spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        steps.append(normalizers.Replace(tokenizers.Regex(r"\A +| +\z|(?<= ) +"), ""))
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    return normalizers.Sequence(steps)


def rebuild_tokenizer(model: model_format.ModelProto) -> tokenizers.Tokenizer:
    """Build a tokenizer for normalised text that uses the model's ids. Its decoded output keeps the space markers."""
    spec = model.trainer_spec
    if spec.treat_whitespace_as_suffix or not model.normalizer_spec.escape_whitespaces:
        raise ValueError(
            "Only SentencePiece models that mark the start of a word are supported"
        )
    # Prefix special and unused pieces with a space so they never match: the marker replaces every space in the input.
    tokens = [
        f" {p.piece}" if p.type in (p.UNKNOWN, p.CONTROL, p.UNUSED) else p.piece
        for p in model.pieces
    ]
    tokenizer = tokenizers.Tokenizer(
        (_build_bpe_model if spec.model_type == spec.BPE else _build_unigram_model)(
            model, tokens
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
        SPACE_MARKER, prepend_scheme="never", split=False
    )
    tokenizer.add_tokens(
        [piece.piece for piece in model.pieces if piece.type == piece.USER_DEFINED]
    )
    tokenizer.decoder = decoders.ByteFallback()
    return tokenizer


def _build_bpe_model(model: model_format.ModelProto, tokens: list[str]) -> models.Model:
    """Build a BPE model whose merges are ranked by the score of the merged piece, as in SentencePiece.

    SentencePiece breaks ties by merging the leftmost pair, which keeps growing, so longer left pieces rank first.
    """
    scores = {
        piece.piece: piece.score for piece in model.pieces if piece.type == piece.NORMAL
    }
    pairs = (
        (piece[:split], piece[split:])
        for piece in scores
        for split in range(1, len(piece))
    )
    merges = [
        (left, right) for left, right in pairs if left in scores and right in scores
    ]
    merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
    spec = model.trainer_spec
    vocab = {token: token_id for token_id, token in enumerate(tokens)}
    # Disable the library's cache: it does not help with distinct pre-tokens, and would outlive the task in each thread.
    return models.BPE(
        vocab,
        merges,
        cache_capacity=0,
        unk_token=tokens[spec.unk_id],
        fuse_unk=True,
        byte_fallback=spec.byte_fallback,
    )


def _build_unigram_model(
    model: model_format.ModelProto, tokens: list[str]
) -> models.Model:
    """Build a unigram model from the pieces and their scores.

    Byte pieces must keep their names, such as ``<0x41>``, so they are scored below any segmentation of that literal.
    """
    min_score = min(piece.score for piece in model.pieces)
    scores = [
        len(piece.piece) * min_score - 1 if piece.type == piece.BYTE else piece.score
        for piece in model.pieces
    ]
    return models.Unigram(
        list(zip(tokens, scores)),
        model.trainer_spec.unk_id,
        model.trainer_spec.byte_fallback,
    )
