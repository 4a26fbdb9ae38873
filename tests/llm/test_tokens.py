"""Tests for token counts and the SentencePiece codec, checked against the reference libraries run on full texts."""

import math
import random

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from reelkit.llm import piece_codec
from reelkit.llm.piece_codec import (
    PieceCodec,
    decode_documents,
    encode_documents,
    load_codec,
)
from reelkit.llm.pieces import PieceModel, model_format, read_tokenizer_file
from reelkit.llm.queries import TOKENIZER
from reelkit.llm.token_counts import SentencePieceCounter, count_tokens, load_counter
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    sort_rows,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"abt e\n\r\t.;{}0é日😀́ﬁ",
    " ",
    "    ",
    "the",
    "ing",
    " and",
    "<s>",
    "<0x41>",
    "<sep>",
]
TEXTS = [
    "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 40)) for seed in range(600)
]
TEXTS += [text or "" for text in EDGE_CASE_TEXTS] + [
    " " * n + suffix for n in range(70) for suffix in ("", "the", "\r")
]


def load_reference_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_proto=read_tokenizer_file(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_buffer(read_tokenizer_file(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def build_tiny_model(model_type, byte_fallback, tidy):
    """Build a tiny model with synthetic scores. ``tidy`` enables NFKC normalisation and extra whitespace removal."""
    model = model_format.ModelProto()
    rng = random.Random(0)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        model_type,
        byte_fallback,
    )
    if tidy:
        rules = sentencepiece.SentencePieceNormalizer(
            rule_name="nmt_nfkc"
        ).serialized_normalizer_spec()
        model.normalizer_spec.precompiled_charsmap = (
            model_format.NormalizerSpec.FromString(rules).precompiled_charsmap
        )
    model.normalizer_spec.remove_extra_whitespaces = tidy
    for piece, piece_type in (
        ("<unk>", "UNKNOWN"),
        ("<s>", "CONTROL"),
        ("</s>", "CONTROL"),
        ("<sep>", "USER_DEFINED"),
    ):
        model.pieces.add(piece=piece, type=piece_type)
    for value in range(256 * byte_fallback):
        model.pieces.add(piece=f"<0x{value:02X}>", type="BYTE")
    for piece in [
        *"▁abtehingd.<>s0x41",
        "▁a",
        "th",
        "he",
        "the",
        "▁the",
        "in",
        "ing",
        "an",
        "▁an",
        "▁and",
        "e▁",
        "ab",
    ]:
        model.pieces.add(piece=piece, score=-rng.uniform(1, 9))
    return PieceModel(model.SerializeToString())


MODELS = {
    "published": lambda: PieceModel(read_tokenizer_file(TOKENIZER)),
    "unigram with bytes": lambda: build_tiny_model(
        "UNIGRAM", byte_fallback=True, tidy=False
    ),
    "tidy unigram": lambda: build_tiny_model("UNIGRAM", byte_fallback=False, tidy=True),
    "BPE without bytes": lambda: build_tiny_model(
        "BPE", byte_fallback=False, tidy=False
    ),
}


@pytest.mark.parametrize("name", MODELS)
@pytest.mark.parametrize("at_once", [3, 1 << 16])
def test_rebuilt_models_and_counts_match_sentencepiece(monkeypatch, name, at_once):
    for limit in ("_NORMALISED_AT_ONCE", "_DECODED_AT_ONCE", "_REMEMBERED_BYTES"):
        monkeypatch.setattr(piece_codec, limit, at_once)
    model = MODELS[name]()
    reference = sentencepiece.SentencePieceProcessor(model_proto=model.content)
    # The two libraries handle combining marks differently when applying a character map.
    texts = [text for text in TEXTS if "tidy" not in name or "́" not in text]
    expected = reference.encode(texts)
    codec = PieceCodec(model)
    encoded = pa.concat_arrays(
        [
            codec.encode(pa.array(batch))
            for batch in (texts[:1], texts[1:300], texts[300:])
        ]
    )
    assert encoded.field("ids").to_pylist() == expected and all(
        encoded.field("parity").to_pylist()
    )
    assert codec.decode(encoded.field("ids")).to_pylist() == reference.decode(expected)

    counter = SentencePieceCounter(model)
    pre_tokens, bounds = counter.pre_tokens(pa.array(TEXTS))
    piece_counts = counter.count_pieces(pre_tokens).to_pylist()
    assert [
        sum(piece_counts[start:end]) for start, end in zip(bounds, bounds[1:])
    ] == list(map(len, reference.encode(TEXTS)))


def test_large_unigram_model_reports_parity_against_full_text_encoding():
    """Use the published pieces with synthetic scores, where "%%%" has two equally scored segmentations."""
    model_proto = MODELS["published"]().definition()
    model_proto.trainer_spec.model_type = "UNIGRAM"
    for rank, piece in enumerate(model_proto.pieces, 1):
        piece.score = -math.log(10 * rank) if piece.type == piece.NORMAL else 0
    reference = sentencepiece.SentencePieceProcessor(
        model_proto=model_proto.SerializeToString()
    )
    texts = [
        f"{random_text(seed, seed)}{'%%%' * (seed % 2)} the end" for seed in range(300)
    ]
    encoded = (
        PieceCodec(PieceModel(model_proto.SerializeToString()))
        .encode(pa.array(texts))
        .to_pylist()
    )
    for row, expected in zip(encoded, reference.encode(texts)):
        assert row["parity"] == (row["ids"] == expected) and row["round_trip"]
        assert sum(reference.get_score(row["ids"])) == pytest.approx(
            sum(reference.get_score(expected)), rel=1e-6
        )
    assert {row["parity"] for row in encoded} == {True, False}


def test_reports_parity_and_round_trip_failures(monkeypatch):
    codec = load_codec(TOKENIZER)
    encode = PieceModel.encode
    monkeypatch.setattr(
        PieceModel,
        "encode",
        lambda self, words: encode(self, [w.replace("cat", "dog") for w in words]),
    )
    encoded = codec.encode(pa.array(["a cat", "", "a dog", "a▁marker"]))
    assert encoded.field("parity").to_pylist() == [False, True, True, True]
    assert encoded.field("round_trip").to_pylist() == [True, True, True, False]


def test_edge_case_rows_round_trip(spark):
    codec = load_codec(TOKENIZER)
    encode = load_reference_encoder(TOKENIZER)
    encoded = encode_documents(
        with_clashing_columns(corpus(spark, edge_case_rows())), codec
    )
    decoded = decode_documents(encoded.drop("text"), codec)
    rows = collect_sorted_rows(
        decoded.select("doc_id", "text", "ids", "n_tokens", "parity", "round_trip")
    )
    texts = sort_rows((doc_id, text or "") for doc_id, text in edge_case_rows())
    assert rows == [
        (doc_id, text, encode(text), len(encode(text)), True, True)
        for doc_id, text in texts
    ]


def test_decoding_skips_null_control_and_out_of_range_ids(spark):
    [hello_id] = load_reference_encoder(TOKENIZER)("Hello")
    ids = spark.sql(
        f"VALUES (1, NULL), (2, array()), (3, array(1, NULL, {hello_id}, -5, 99999, 2)) AS ids (doc_id, ids)"
    )
    assert collect_sorted_rows(
        decode_documents(ids, load_codec(TOKENIZER)).drop("ids")
    ) == [(1, ""), (2, ""), (3, "Hello")]


@pytest.mark.parametrize(
    "name, frequent_terms",
    [
        (TOKENIZER, 0),
        (TOKENIZER, 100_000),
        ("byte_bpe_50k.json", 50),
        ("word_bpe_49k.json", 50),
    ],
)
def test_edge_case_token_counts_match_reference_encoder(
    spark, no_broadcast, name, frequent_terms
):
    rows = [*edge_case_rows(), *enumerate([*TEXTS, "a▁marker"], 100)]
    encode = load_reference_encoder(name)
    counts = count_tokens(
        with_clashing_columns(corpus(spark, rows)), load_counter(name), frequent_terms
    )
    assert collect_sorted_rows(counts) == sort_rows(
        (n, len((text or "").encode()), len(encode(text or ""))) for n, text in rows
    )


def test_handles_empty_corpus_and_rejects_unsupported_file_type(spark):
    assert count_tokens(corpus(spark, []), load_counter(TOKENIZER)).isEmpty()
    assert collect_sorted_rows(
        count_tokens(corpus(spark, [(1, None)]), load_counter(TOKENIZER))
    ) == [(1, 0, 0)]
    assert encode_documents(corpus(spark, []), load_codec(TOKENIZER)).isEmpty()
    with pytest.raises(ValueError, match=r"\.model or \.json"):
        load_counter("ranks.tiktoken")
