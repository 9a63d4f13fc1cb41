"""Tests for packing documents into fixed-length sequences."""

from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from careloom.llm import bpe
from careloom.llm.packing import Layout, best_fit_decreasing, pack_sequences, pack_texts
from careloom.llm.queries import SEQUENCE_LENGTH, packed_sequences
from tests.llm.corpus import EDGE_CASE_TEXTS, read_column, create_df, collect_sorted

TOKENIZED_SCHEMA = "doc_id long, token_ids array<int>"


def unpack_sequences(sequences_df, layout: Layout) -> dict[int, list[int]]:
    """Reconstruct each document's token IDs, validating position IDs and padding."""
    table = sequences_df.toArrow()
    chunks_by_doc = defaultdict(dict)
    matrices = (
        layout.matrix(table[name]).tolist() for name in ("input_ids", "position_ids")
    )
    for row, input_ids, position_ids in zip(table.to_pylist(), *matrices):
        bounds = row["cu_seqlens"]
        assert (bounds[0], bounds[-1]) == (0, row["n_tokens"])
        assert set(input_ids[bounds[-1] :]) <= {layout.pad_id} and not any(
            position_ids[bounds[-1] :]
        )
        for doc_id, offset, start, end in zip(
            row["doc_ids"], row["doc_offsets"], bounds, bounds[1:]
        ):
            assert (
                position_ids[start:end] == list(range(end - start))
                and offset not in chunks_by_doc[doc_id]
            )
            chunks_by_doc[doc_id][offset] = input_ids[start:end]
    return {
        doc_id: [i for offset in sorted(chunks) for i in chunks[offset]]
        for doc_id, chunks in chunks_by_doc.items()
    }


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_decreasing_matches_brute_force(case):
    sequence_length, sizes = case
    capacities, expected = [], []
    for size in sorted(sizes, reverse=True):
        if not any(capacity >= size for capacity in capacities):
            capacities.append(sequence_length)
        capacity = min(capacity for capacity in capacities if capacity >= size)
        capacities[capacities.index(capacity)] -= size
        expected.append((size, sequence_length - capacity))
    sequence_ids, start_offsets = best_fit_decreasing(sizes, sequence_length)
    assert sorted(zip(sizes, start_offsets)) == sorted(expected)
    assert len(set(sequence_ids)) == len(capacities)


def test_pack_sequences_matches_expected_output(spark):
    layout = Layout(5, pad_id=0, n_ids=100)
    rows = [
        (1, [11, 12]),
        (2, [21, 22, 23, 24, 25, 26]),
        (3, [31, 32, 33, 34]),
        (4, None),
        (5, []),
    ]
    table = pack_sequences(
        create_df(spark, rows, TOKENIZED_SCHEMA).coalesce(1), layout
    ).toArrow()
    assert layout.matrix(table["input_ids"]).tolist() == [
        [21, 22, 23, 24, 25],
        [31, 32, 33, 34, 26],
        [11, 12, 0, 0, 0],
    ]
    assert layout.matrix(table["position_ids"])[1].tolist() == [0, 1, 2, 3, 0]
    assert table["cu_seqlens"].to_pylist() == [[0, 5], [0, 4, 5], [0, 2]]
    assert table["doc_ids"].to_pylist() == [[2], [3, 2], [1]]
    assert table["doc_offsets"].to_pylist() == [[0], [0, 5], [0]]


def test_large_token_ids_and_long_documents_round_trip(spark):
    layout = Layout(16, pad_id=7, n_ids=200_000)
    rows = [(n, list(range(100_000 - n, 100_000))) for n in [*range(1, 50), 5000]]
    sequences_df = pack_sequences(
        create_df(spark, rows, TOKENIZED_SCHEMA), layout, pool_tokens=1
    )
    assert unpack_sequences(sequences_df, layout) == dict(rows)
    assert sequences_df.select("sequence_id").distinct().count() == sequences_df.count()


def test_packs_duplicate_rows_and_null_doc_ids(spark):
    tokenized_df = create_df(
        spark, [(1, [5]), (1, [5]), (None, [6, 6])], TOKENIZED_SCHEMA
    ).coalesce(1)
    (sequence,) = pack_sequences(tokenized_df, Layout(4, 0, 10)).collect()
    assert sequence.doc_ids == [None, 1, 1]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [])]])
def test_input_without_tokens_returns_no_sequences(spark, rows):
    assert (
        pack_sequences(
            create_df(spark, rows, TOKENIZED_SCHEMA), Layout(4, 0, 10)
        ).collect()
        == []
    )


def test_rejects_out_of_range_token_id(spark):
    with pytest.raises(PythonException, match="Token ids must lie"):
        pack_sequences(
            create_df(spark, [(1, [70_000])], TOKENIZED_SCHEMA), Layout(4, 0, 60_000)
        ).collect()


def test_pack_texts_matches_bpe_encoder(documents, vocabulary):
    docs_df = documents([*EDGE_CASE_TEXTS, "<|endoftext|>"])
    expected = [
        [*row.token_ids, vocabulary.size]
        for row in collect_sorted(bpe.encode(docs_df, vocabulary))
    ]
    unpacked = unpack_sequences(
        pack_texts(docs_df, vocabulary, 32), Layout.of(vocabulary, 32)
    )
    assert unpacked == dict(enumerate(expected))


def test_packed_sample_decodes_to_original_texts(
    spark, sample_dir, vocabulary, tmp_path
):
    packed_sequences(spark, sample_dir, output_path := str(tmp_path / "packed"))
    packed_df = spark.read.parquet(output_path)
    ids_by_doc = unpack_sequences(packed_df, Layout.of(vocabulary, SEQUENCE_LENGTH))
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    texts = [
        b"".join(map(id_to_token.get, ids_by_doc[doc_id][:-1])).decode()
        for doc_id in sorted(ids_by_doc)
    ]
    assert texts == read_column(sample_dir, "documents", "text")
    assert (
        sum(map(len, ids_by_doc.values())) > 0.98 * SEQUENCE_LENGTH * packed_df.count()
    )
