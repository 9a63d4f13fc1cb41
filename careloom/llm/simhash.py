"""Near-duplicate document detection using SimHash fingerprints.

Fingerprints are deduplicated before the search. Two fingerprints within Hamming distance ``d``
agree on one of ``d + 1`` blocks, so there are that many tables, each with a different block rotated
to the front. Spark range-partitions the tables by Gray rank into evenly sized cells, regardless of
skew. The cells' common bits form the upper levels of an index, which are broadcast; each task
builds the lower levels for its cell. A fingerprint is searched in its own cell, and replicated to a
later one only if the upper levels cannot prune it. Each cell emits a star graph per group rather
than all pairs, and connected components merges the stars.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from careloom.llm.frames import (
    restore_passthrough_columns,
    join_lookup,
    alias_passthrough_columns,
    text_or_empty,
    with_struct_fields,
)
from careloom.llm.gray_index import GrayIndex
from careloom.llm.workers import make_arrow_udf, prepare_workers
from careloom.operators.components import connected_components
from careloom.storage.scratch import materialize

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Largest batch whose per-bit counts cannot overflow uint16.
HASH_BATCH_SIZE = 65_535
CELL_SIZE = 500_000
# Caps the size of the broadcast index (about 40 bytes per cell). Past this limit, cells get larger.
MAX_CELLS = 1 << 20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        (xxh64_intdigest(b" ".join(shingle), SEED) for shingle in shingles), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def add_fingerprints(
    docs: DataFrame, *, text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a column with each text's :func:`fingerprint`."""

    def fingerprint_batch(texts: pa.Array) -> dict:
        values = [fingerprint(text.as_py(), shingle_words) for text in texts]
        return {"fingerprint": pa.array(values, pa.int64())}

    fingerprint_udf = make_arrow_udf(
        docs.sparkSession, fingerprint_batch, "fingerprint long"
    )
    return with_struct_fields(
        docs, fingerprint_udf(text_or_empty(text_col).cast("binary"))
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return each row's ID, ``fingerprint`` and ``component_id``, dropping all other columns.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest ID in the connected component. Null and empty texts are matched
    like any other. A row with a null ID can connect other rows but never supplies the component ID.
    """
    texts_df = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fingerprints_df = add_fingerprints(texts_df, shingle_words=shingle_words).drop(
        "text"
    )
    grouped_df = group_fingerprints(fingerprints_df, max_distance, cell_size)
    return grouped_df.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ID in each of the :func:`near_duplicate_groups`.

    Exact duplicates are reduced to one row. Rows with a shared or null ID are distinguished by text.
    """
    key = F.concat_ws(":", F.col(id_col).cast("string"), F.hex(F.xxhash64(text_col)))
    keyed_df = alias_passthrough_columns(
        docs, id=F.col(id_col), text=F.col(text_col), key=key
    )
    fingerprints_df = add_fingerprints(
        keyed_df.select("id", "key", "text"), shingle_words=shingle_words
    )
    first_key = F.min(F.struct(F.isnull("id"), "id", "key"))["key"].alias("key")
    keys_df = (
        group_fingerprints(fingerprints_df.drop("text"), max_distance)
        .groupBy("group")
        .agg(first_key)
    )
    # The join and the window use the same key, so the texts are shuffled only once.
    row_num = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduped_df = (
        keyed_df.join(keys_df, "key", "left_semi")
        .withColumn("repeat", row_num)
        .where("repeat = 1")
    )
    return restore_passthrough_columns(deduped_df, docs)


def group_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Add ``group`` and ``component_id`` to a DataFrame with ``id`` and ``fingerprint`` columns.

    ``group`` is the smallest fingerprint in the component, and ``component_id`` the smallest ID.
    """
    df = materialize(df, "fingerprints")
    distinct_df = materialize(
        df.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct"
    )
    components_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance, cell_size)
    )
    groups_df = distinct_df.join(components_df, F.expr("fingerprint = vertex"), "left")
    groups_df = groups_df.selectExpr(
        "fingerprint", "id", "coalesce(component, fingerprint) AS group"
    )
    groups_df = materialize(groups_df, "groups")
    component_ids_df = groups_df.groupBy("group").agg(F.min("id").alias("component_id"))
    return join_lookup(
        df, join_lookup(groups_df, component_ids_df, "group").drop("id"), "fingerprint"
    )


def find_near_duplicate_edges(
    distinct_df: DataFrame, max_distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` that connect all near duplicates among distinct fingerprints."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie from 0 to 63")
    spark = distinct_df.sparkSession
    tables = _RotationTables(max_distance)
    prepare_workers(spark)
    n_cells = min(
        max(ceil(tables.count * distinct_df.count() / cell_size), 1), MAX_CELLS
    )
    entries_df = tables.entries(distinct_df).repartitionByRange(
        n_cells, "table", "rank"
    )
    cell_id = F.spark_partition_id().cast("long") * tables.count + F.col("table")
    entries_df = materialize(
        entries_df.select(cell_id.alias("cell"), "rank", "code", "fingerprint"), "cells"
    )

    cells_df = entries_df.groupBy("cell").agg(
        F.expr("bit_and(code) AS pattern"),
        F.expr("~(bit_and(code) ^ bit_or(code)) AS mask"),
        F.expr("max_by(code, rank) AS last_code"),
    )
    router = spark.sparkContext.broadcast(
        _CellRouter(cells_df.toArrow().sort_by("cell"), tables)
    )

    def route_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            yield from router.value.visitors(batch)

    def build_cell_edges(cell: pa.Table) -> pa.Table:
        return _build_star_edges(cell, tables)

    routed_df = entries_df.mapInArrow(route_entries, entries_df.schema)
    return routed_df.groupBy("cell").applyInArrow(build_cell_edges, "a long, b long")


@dataclass(frozen=True)
class _RotationTables:
    """Tables of bit-rotated fingerprints. Near duplicates share the leading block in at least one."""

    max_distance: int

    @property
    def count(self) -> int:
        return self.max_distance + 1

    @property
    def leading_block(self) -> int:
        return -1 << (64 - 64 // self.count)

    def entries(self, distinct_df: DataFrame) -> DataFrame:
        """Return a row per fingerprint and ``table``, with its rotated ``code`` and Gray ``rank``."""

        def rotate_left(bits: int) -> Column:
            high_bits = F.shiftrightunsigned("fingerprint", 64 - bits)
            return F.shiftleft("fingerprint", bits).bitwiseOR(high_bits)

        codes = F.array(
            *(rotate_left(table * (64 // self.count)) for table in range(self.count))
        )
        entries_df = distinct_df.select(
            "fingerprint", F.posexplode(codes).alias("table", "code")
        )
        entries_df = entries_df.withColumn("rank", F.col("code"))
        for shift in (1, 2, 4, 8, 16, 32):
            entries_df = entries_df.withColumn(
                "rank", F.expr(f"rank ^ (rank >>> {shift})")
            )
        return entries_df


class _CellRouter:
    """Routes entries using the upper levels of each table's index, whose leaves are the cells."""

    def __init__(self, cells: pa.Table, tables: _RotationTables) -> None:
        self._tables = tables
        self._cells, patterns, masks, self._last_codes = (
            c.to_numpy() for c in cells.columns
        )
        table_filters = [
            self._cells % tables.count == table for table in range(tables.count)
        ]
        self._indexes = [
            (self._cells[f], GrayIndex(patterns[f], masks[f])) for f in table_filters
        ]

    def visitors(self, entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Replicate entries, with a null rank, to later cells that may contain a near duplicate."""
        source_cells = entries["cell"].to_numpy()
        codes = entries["code"].to_numpy()
        block_mask = self._tables.leading_block
        # Equal leading blocks sort together, so only a cell's last block can cross its boundary.
        at_boundary = (
            codes ^ self._last_codes[np.searchsorted(self._cells, source_cells)]
        ) & block_mask == 0
        for table, (cells, index) in enumerate(self._indexes):
            rows = np.flatnonzero(
                at_boundary & (source_cells % self._tables.count == table)
            )
            for query_idx, match_idx in index.search(
                codes[rows], self._tables.max_distance, block_mask
            ):
                is_later = cells[match_idx] > source_cells[rows[query_idx]]
                replicas = entries.take(rows[query_idx[is_later]])
                columns = [
                    cells[match_idx[is_later]],
                    pa.nulls(len(replicas), pa.int64()),
                ]
                yield pa.record_batch(
                    [*columns, *replicas.columns[2:]], schema=entries.schema
                )


def _build_star_edges(cell: pa.Table, tables: _RotationTables) -> pa.Table:
    """Query a cell's index with its own and replicated entries, and link each to its group's root."""
    cell = cell.take(pc.sort_indices(cell["rank"], null_placement="at_end"))
    codes = cell["code"].to_numpy()
    fingerprints = cell["fingerprint"].to_numpy()
    index = GrayIndex(codes[: len(cell) - cell["rank"].null_count])
    parents = np.arange(len(cell))
    for pairs in index.search(codes, tables.max_distance, tables.leading_block):
        _union_pairs(parents, *pairs)
    non_roots = np.flatnonzero(parents != np.arange(len(cell)))
    return pa.table(
        {
            "a": fingerprints[non_roots],
            "b": fingerprints[_find_roots(parents, non_roots)],
        }
    )


def _union_pairs(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each pair, making the lower-numbered root the parent."""
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the root of each node, applying path compression to ``parents`` in place."""
    while ((ancestors := parents[parents[nodes]]) != parents[nodes]).any():
        parents[nodes] = ancestors
    return ancestors
