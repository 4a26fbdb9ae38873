"""Tokenizer file loading, SentencePiece model parsing, and pre-tokenization that preserves piece boundaries."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format

from reelkit.llm.batches import TextBytes

SPACE_MARKER = "▁"


def read_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    """Read a tokenizer file by absolute path or relative to ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``).

    The file is read on the driver and serialised with the tasks, so executors do not need a local copy.
    """
    return (
        Path(tokenizer_dir or os.environ.get("TOKENIZER_DIR", "")) / name
    ).read_bytes()


@dataclass(frozen=True)
class PieceModel:
    """A serialised BPE or unigram SentencePiece ``.model`` file. Derived state is built lazily in each task."""

    content: bytes

    def definition(self) -> model_format.ModelProto:
        """Parse the model and return a new protobuf message."""
        model = model_format.ModelProto.FromString(self.content)
        if model.trainer_spec.model_type not in (
            model.trainer_spec.BPE,
            model.trainer_spec.UNIGRAM,
        ):
            raise ValueError("Only BPE and unigram SentencePiece models are supported")
        return model

    def normalise(self, texts: list[str]) -> pa.Array:
        """Apply ``sentencepiece`` normalisation to each text."""
        return pa.array(self._processor.normalize(texts), pa.string())

    def cut(self, normalised: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split normalised texts into a flat array of pre-tokens and per-text offsets. Space markers become spaces.

        Texts are split between characters that are never adjacent within a piece. No piece can span such a boundary,
        so the pre-tokens encode to the same pieces as the full text, unless unigram scores tie within rounding error.
        """
        text_bytes = TextBytes.of(pc.replace_substring(normalised, SPACE_MARKER, " "))
        is_boundary = np.ones(len(text_bytes.data) + 1, bool)
        is_boundary[1:-1] = ~self._joined[
            text_bytes.data[:-1].astype(np.uint16) << 8 | text_bytes.data[1:]
        ]
        is_boundary[text_bytes.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(text_bytes.data)
        return pa.StringArray.from_buffers(len(offsets) - 1, *buffers), np.searchsorted(
            offsets, text_bytes.bounds
        )

    def encode(self, pre_tokens: list[str]) -> list[list[int]]:
        """Encode already normalised pre-tokens as ``sentencepiece`` token ids."""
        return self._verbatim_processor.encode(pre_tokens, num_threads=1)

    def encode_whole(self, text: str) -> list[int]:
        """Encode a full raw text as ``sentencepiece`` token ids."""
        return self._processor.encode(text)

    @cached_property
    def _joined(self) -> np.ndarray:
        """Boolean lookup table of the byte pairs that must not be split."""
        model = self.definition()
        no_split = np.zeros((256, 256), bool)
        for piece in model.pieces:
            if piece.type in (piece.NORMAL, piece.USER_DEFINED, piece.UNUSED):
                piece_bytes = np.frombuffer(
                    piece.piece.replace(SPACE_MARKER, " ").encode(), np.uint8
                )
                no_split[piece_bytes[:-1], piece_bytes[1:]] = True
        no_split[:, 0x80:0xC0] = True
        if not model.trainer_spec.byte_fallback:
            # Without byte fallback, consecutive unknown characters encode to a single piece.
            no_split[:, np.arange(256) != ord(" ")] = True
        return no_split.ravel()

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def _verbatim_processor(self) -> sentencepiece.SentencePieceProcessor:
        model = self.definition()
        model.normalizer_spec.precompiled_charsmap = b""
        model.normalizer_spec.add_dummy_prefix = (
            model.normalizer_spec.remove_extra_whitespaces
        ) = False
        return sentencepiece.SentencePieceProcessor(
            model_proto=model.SerializeToString()
        )
