"""Tests for SimHash fingerprints, the Gray-order index and clustering against brute force."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64

from careloom.llm.gray_index import GrayIndex
from careloom.llm.queries import near_duplicates
from careloom.llm.simhash import drop_near_duplicates, fingerprint, group_fingerprints
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column,
    create_df,
    collect_sorted,
    generate_text,
)


def compute_reference_fingerprint(text: str) -> int:
    words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_hamming_distances(codes: np.ndarray) -> np.ndarray:
    return np.bitwise_count((codes[:, None] ^ codes).view(np.uint64))


def find_reference_components(codes: np.ndarray, max_distance: int) -> list[int]:
    adjacency = compute_hamming_distances(codes) <= max_distance
    labels = np.arange(len(codes))
    while (
        (min_labels := np.where(adjacency, labels, len(codes)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def generate_clustered_fingerprints(seed: int) -> np.ndarray:
    """Generate near-duplicate chains, a cluster varying only in low bits, and exact duplicates."""
    rng = random.Random(seed)
    codes = [0, (1 << 64) - 1, 1 << 63]
    for _ in range(40):
        code = rng.getrandbits(64)
        for _ in range(10):
            code ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            codes.append(code)
    codes += [code ^ rng.getrandbits(16) for _ in range(300)] + [code] * 100
    return np.array(codes, np.uint64).view(np.int64)


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS[1:], "a b c", "a b c d", generate_text(300, 1)], ids=len
)
def test_fingerprint_matches_bitwise_majority_reference(text):
    assert fingerprint(text.encode()) % (1 << 64) == compute_reference_fingerprint(text)


def test_bit_counts_do_not_overflow_on_long_text():
    assert fingerprint(b"again " * 200_000) == fingerprint(b"again again again")


@pytest.mark.parametrize("max_distance", [0, 2, 5])
def test_gray_index_search_matches_brute_force(max_distance):
    codes = np.sort(generate_clustered_fingerprints(1))
    pairs = [
        pair
        for batch in GrayIndex(codes).search(codes, max_distance)
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == list(
        zip(*np.nonzero(compute_hamming_distances(codes) <= max_distance))
    )


@pytest.mark.parametrize(
    ("max_distance", "cell_size"), [(2, 60), (3, 100), (0, 100_000)]
)
def test_grouping_preserves_edges_across_cells(
    spark, as_if_large, max_distance, cell_size
):
    codes = generate_clustered_fingerprints(max_distance)
    fingerprints_df = create_df(
        spark, list(enumerate(codes.tolist())), "id long, fingerprint long"
    )
    components_df = group_fingerprints(fingerprints_df, max_distance, cell_size).select(
        "id", "component_id"
    )
    assert [
        row.component_id for row in collect_sorted(components_df)
    ] == find_reference_components(codes, max_distance)


def test_deduplication_keeps_one_row_per_component(spark):
    long_text = generate_text(100_000, 1)
    short_text = generate_text(80, 2)
    rows = [
        (5, long_text),
        (3, f"{long_text} end"),
        (None, long_text),
        (7, short_text),
        (7, short_text),
        (8, None),
        (9, ""),
    ]
    rows += [(None, generate_text(80, 3)), (None, generate_text(80, 4))]
    deduplicated_rows = drop_near_duplicates(
        create_df(spark, rows, "doc_id long, text string")
    ).collect()
    assert sorted(map(tuple, deduplicated_rows), key=str) == sorted(
        [rows[n] for n in (1, 3, 5, 7, 8)], key=str
    )


def test_near_duplicates_match_reference_on_sample(spark, sample_dir):
    rows = collect_sorted(near_duplicates(spark, sample_dir))
    texts = read_column(sample_dir, "documents", "text")
    assert [row.fingerprint for row in rows] == [
        f"{compute_reference_fingerprint(t):016x}" for t in texts
    ]
    codes = np.array([int(row.fingerprint, 16) for row in rows], np.uint64)
    expected = [rows[n].doc_id for n in find_reference_components(codes, 2)]
    assert [row.component_id for row in rows] == expected
