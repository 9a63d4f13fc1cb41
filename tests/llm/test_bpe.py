"""Tests for byte-pair encoding, using tiktoken as the reference implementation."""

import struct
import sys
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from careloom.llm.bpe import SPLIT_PATTERN, Codec, Vocabulary, decode, encode
from careloom.llm.perfect_hash import PerfectHash
from careloom.llm.queries import token_round_trip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column,
    create_df,
    collect_sorted,
    generate_text,
)


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return tiktoken.Encoding(
        "expected",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Codec(vocabulary)


@settings(deadline=None)
@given(st.sets(st.binary(max_size=5), min_size=1, max_size=200))
def test_hash_is_minimal_and_perfect(keys):
    keys = pa.array(list(keys), pa.binary())
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(len(keys)))


@settings(deadline=None)
@given(st.lists(st.text() | st.text("ae1 \n\t'slé.\xa0\x1c"), min_size=1, max_size=5))
def test_token_ids_match_tiktoken(encoder, expected_ids, texts):
    assert encoder.encode(pa.array(texts, pa.binary())).to_pylist() == [
        *map(expected_ids, texts)
    ]


def test_pre_tokenization_matches_tiktoken_across_code_points(encoder, expected_ids):
    # After a letter or digit, "'s" is one pre-token; other characters absorb the apostrophe.
    code_points = [*range(0xD800), *range(0xE000, 0x40000), sys.maxunicode]
    texts = ["'s".join(map(chr, code_points[offset::256])) for offset in range(256)]
    assert encoder.encode(pa.array(texts, pa.binary())).to_pylist() == [
        *map(expected_ids, texts)
    ]


def test_invalid_utf8_is_replaced(encoder, expected_ids):
    # These byte strings are intentionally invalid UTF-8.
    texts = [b"a\xff\xc3", b"\xe0 \xd5\x98's"]
    expected = [expected_ids(text.decode(errors="replace")) for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_and_long_texts_round_trip(documents, vocabulary, expected_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "a" * 20_000,
        " " * 5_000 + "x",
        generate_text(100_000, 1),
    ]
    rows = collect_sorted(decode(encode(documents(texts), vocabulary), vocabulary))
    assert [row.token_ids for row in rows] == [
        expected_ids(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]


def test_pre_token_in_vocabulary_skips_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"aa": 257}
    ids = Codec(Vocabulary(ranks)).encode(pa.array([b"abc", b"abcd", b"aaa"]))
    assert ids.to_pylist() == [[256], [97, 98, 99, 100], [257, 97]]


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    id_lists = [None, [], [64], [64, None], [-1], [vocabulary.size]]
    df = create_df(spark, list(enumerate(id_lists)), "id long, token_ids array<int>")
    decoded = [row.decoded for row in collect_sorted(decode(df, vocabulary))]
    assert decoded == [None, b"", b"a", None, None, None]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_sample_digests_match_reference(spark, sample_dir, expected_ids):
    def build_expected_row(text: str) -> tuple:
        ids = expected_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return len(ids), sha256(packed).hexdigest(), sha256(text.encode()).hexdigest()

    expected = [
        build_expected_row(text)
        for text in read_column(sample_dir, "documents", "text")
    ]
    assert [
        row[1:] for row in collect_sorted(token_round_trip(spark, sample_dir))
    ] == expected
