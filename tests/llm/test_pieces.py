"""Test token counting, encoding and decoding against the SentencePiece library."""

import os
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from rarecast.functions.frames import create_local_df
from rarecast.llm import queries
from rarecast.llm.kernels.character_map import CharacterMap
from rarecast.llm.kernels.transducer import Encoder, decode_batches
from rarecast.llm.kernels.viterbi import PieceCounter
from rarecast.llm.kernels.vocabulary import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    Vocabulary,
)
from rarecast.llm.piece_models import DEFAULT_MODEL, load_vocabulary
from rarecast.llm.pieces import decode, encode, encode_and_verify
from rarecast.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    get_executed_plan,
    generate_text,
)
from tests.support import read_pandas

# Synthetic pieces with scores chosen to produce many ties.
SCORES = {
    "▁": -2,
    "a": -2,
    "b": -2,
    "c": -3,
    "aa": -4,
    "ab": -4,
    "ba": -4,
    "bc": -1,
    "▁a": -4,
}
SCORES |= {"▁▁": -4, "aba": -6, "abc": -3, "▁ab": -5, "aaaa": -8, "cé": -2, "cab": -9}


def build_model_proto(kind, byte_fallback=True, prefix=True, squeeze=False, extra=()):
    def encode_field(field_number, body):
        return bytes([field_number << 3 | 2, len(body)]) + body

    pieces = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), *extra]
    pieces += [(piece, score, NORMAL) for piece, score in SCORES.items()]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]
    entries = [
        encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in pieces
    ]
    trainer_spec = encode_field(2, bytes([0x18, kind, 0x98, 0x02, byte_fallback]))
    return (
        b"".join(entries)
        + trainer_spec
        + encode_field(3, bytes([0x18, prefix, 0x20, squeeze]))
    )


def build_model_proto_with_charsmap(rule_name, kind, **options):
    """Build a model with a built-in character map. Protobuf merges concatenated messages."""
    character_map = SentencePieceNormalizer(
        rule_name=rule_name
    ).serialized_model_proto()
    return character_map + build_model_proto(kind, **options)


@pytest.fixture(scope="module")
def real_model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


def assert_matches_sentencepiece(model, text_strategy):
    vocabulary = Vocabulary.parse(model)
    reference = SentencePieceProcessor(model_proto=model)
    counter = PieceCounter(vocabulary)
    encoder = Encoder(vocabulary)

    @settings(max_examples=200, deadline=None, database=None, derandomize=True)
    @given(st.lists(text_strategy, max_size=4))
    def check_encoding(batch):
        expected_ids = reference.encode(batch, num_threads=1)
        sliced = pa.array(["cut off", *batch])[1:]
        assert encoder.encode(sliced).to_pylist() == expected_ids
        assert counter.count(sliced).to_pylist() == list(map(len, expected_ids))

    check_encoding()


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
@pytest.mark.parametrize(
    "options",
    [
        {},
        {"byte_fallback": False},
        {"prefix": False},
        {"squeeze": True},
        {"extra": [("a▁", -1, NORMAL), ("a▁b", -2, NORMAL)]},
    ],
    ids=str,
)
def test_tie_breaking_matches_sentencepiece(kind, options):
    model = build_model_proto(kind, **options)
    assert_matches_sentencepiece(model, st.text("aab c é\n🙂", max_size=30))

    vocabulary = Vocabulary.parse(model)
    reference = SentencePieceProcessor(model_proto=model)
    vocab_size = reference.vocab_size()
    strides = product(range(vocab_size), range(4))
    id_lists = [
        [(start + step * i) % vocab_size for i in range(4)] for start, step in strides
    ]
    assert next(
        decode_batches(vocabulary, [pa.array(id_lists)])
    ).to_pylist() == reference.decode(id_lists)


@pytest.mark.parametrize("rules", ["nfkc", "nmt_nfkc_cf"])
def test_character_map_normalisation_matches_sentencepiece(rules):
    characters = [chr(code) for code in range(0x30000) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(characters[start : start + 7]) for start in range(0, len(characters), 7)
    ]
    # Combining sequences must compose within a text, but not across text boundaries.
    texts += ["e\u0301", "e", "\u0301", "", "\u1100\u1161\u11a8\u1100\u1161", "ｶﾞｶ"]
    model = build_model_proto_with_charsmap(rules, UNIGRAM, prefix=False)
    # Append a normaliser setting that disables whitespace escaping, so only the map applies.
    reference = SentencePieceNormalizer(
        model_proto=model + bytes([0x1A, 2, 0x28, False])
    )
    character_map = CharacterMap(Vocabulary.parse(model).character_map)
    normalised = character_map.rewrite(pa.array(texts, pa.large_string()))
    assert normalised.to_pylist() == reference.normalize(texts) != texts


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
@pytest.mark.parametrize("options", [{}, {"squeeze": True}, {"prefix": False}], ids=str)
def test_encoding_with_character_map_matches_sentencepiece(kind, options):
    # Characters that normalisation case-folds, composes, expands, deletes or maps to spaces.
    text_strategy = st.text("abcAｂe\u0301ﬁ¨\x01\x00 \n\u3000▁", max_size=12)
    assert_matches_sentencepiece(
        build_model_proto_with_charsmap("nmt_nfkc_cf", kind, **options), text_strategy
    )


def test_character_map_is_applied_on_executors(spark):
    texts = [*EDGE_CASE_TEXTS, "\x01", "ａｂ\n" * 50_000]
    model = build_model_proto_with_charsmap("nmt_nfkc", UNIGRAM)
    vocabulary = Vocabulary.parse(model)
    reference = SentencePieceProcessor(model_proto=model)
    result_df = encode_and_verify(
        count_tokens(make_documents(spark, texts), vocabulary), vocabulary
    )
    for row, text in zip(sorted(result_df.collect()), texts, strict=True):
        assert row.piece_ids == (None if text is None else reference.encode(text))
        assert row.n_tokens == len(row.piece_ids or [])


def test_arbitrary_text_encoding_matches_sentencepiece(real_model):
    assert_matches_sentencepiece(
        real_model, st.text() | st.text(" ▁\ttheinga=.0", max_size=60)
    )


def test_handles_edge_case_long_and_repeated_texts(spark, real_model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        "ab" * 50_000,
        " " * 1000,
        "one",
        "own ▁ mark",
    ]
    conflicting_columns = {
        "n_tokens": F.lit("x"),
        "piece_ids": F.lit(1),
        "decoded": F.lit(None).cast("int"),
    }
    docs_df = make_documents(spark, texts).withColumns(conflicting_columns)
    vocabulary = load_vocabulary()
    result_df = encode_and_verify(count_tokens(docs_df, vocabulary), vocabulary)
    reference = SentencePieceProcessor(model_proto=real_model)
    for row, text in zip(sorted(result_df.collect()), texts, strict=True):
        assert row.piece_ids == (None if text is None else reference.encode(text))
        assert row.n_tokens == (row.n_pieces or 0) == len(row.piece_ids or [])
        assert row.round_trip == ("▁" not in (text or "")) and row.decoded is None
    assert "Exchange" not in get_executed_plan(result_df)
    assert encode_and_verify(
        count_tokens(docs_df.limit(0), vocabulary), vocabulary
    ).isEmpty()


def test_round_trip_uses_one_udf_and_matches_encode_then_decode(spark):
    vocabulary = Vocabulary.parse(build_model_proto(BPE, squeeze=True))
    docs_df = make_documents(spark, EDGE_CASE_TEXTS).withColumn("_encoded", F.lit(1))
    fused_df = encode_and_verify(docs_df, vocabulary)
    two_step_df = decode(encode(docs_df, vocabulary), vocabulary)
    assert get_executed_plan(fused_df).count("piece_model(") == 1
    for row, expected in zip(
        sorted(fused_df.collect()), sorted(two_step_df.collect()), strict=True
    ):
        assert row[:6] == expected[:6] and row.round_trip == (
            expected.decoded == row.text
        )


def test_decode_handles_control_and_invalid_ids(spark):
    vocabulary = Vocabulary.parse(build_model_proto(BPE))
    invalid_byte_id, word_id = (
        vocabulary.pieces.index(piece) for piece in ("<0xFF>", "▁ab")
    )
    rows = enumerate([None, [], [1, word_id, invalid_byte_id], [None, -5, 10**6]])
    decoded_df = decode(
        create_local_df(spark, rows, "doc_id int, piece_ids array<int>"), vocabulary
    )
    assert collect_by_id(decoded_df, "decoded") == {
        0: None,
        1: "",
        2: "ab�",
        3: " ⁇ " * 3,
    }


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        Vocabulary.parse(build_model_proto(BPE, extra=[("<sep>", 0, 4)]))


def test_queries_match_sentencepiece(spark, small_dir, real_model):
    docs = read_pandas(small_dir, "documents")
    reference = SentencePieceProcessor(model_proto=real_model)
    expected = dict(zip(docs.doc_id, reference.encode(list(docs.text))))
    round_trip_df = queries.piece_round_trip(spark, small_dir).where("round_trip")
    assert collect_by_id(round_trip_df, "piece_ids") == expected
    counts = collect_by_id(queries.token_counts(spark, small_dir), "n_tokens")
    assert counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
