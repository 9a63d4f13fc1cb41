"""Aggregate counts across senders and return to each sender the totals for its own keys.

This is equivalent to a grouped sum joined back to its input. One Spark row per key would shuffle
many times the size of the source text, so keys are shuffled as sorted, compressed slices and the
responses contain only the totals. Keys are uniform hashes and unique within a sender, so frequent
keys do not cause skew.

Each sender partitions its keys by their leading bits, and slices with the same prefix are shuffled
to the same bucket (the ``meeting`` column). If that would make the slices too small, intermediate
buckets first merge coarser slices from groups of senders, then act as senders for the next hop.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from careloom.llm.arrays import factorize_hashes, lengths_to_offsets

SLICE_SCHEMA = "meeting long, sender long, first_key long, gaps binary, counts binary"
RESPONSE_SCHEMA = "meeting long, sender long, totals binary, n_odd long"
# Limits the fan-out to 2 ** 13 slices per sender.
BITS_PER_HOP = 13


@dataclass(frozen=True)
class CountExchange:
    """Routes slices to ``2 ** total_bits`` buckets, using a longer key prefix at each hop."""

    total_bits: int
    bits_per_hop: int = BITS_PER_HOP
    hop: int = 1

    def slices(self, sender: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Partition a sender's sorted keys into slices for this hop.

        Sender IDs must be well distributed in their low bits.
        """
        n_hops = ceil(self.total_bits / self.bits_per_hop)
        routed_bits, key_bits = (
            self.total_bits * h // n_hops for h in (self.hop - 1, self.hop)
        )
        sender_bits = self.total_bits - key_bits
        n_slices = 1 << (key_bits - routed_bits)
        # After the first hop, each sender is a bucket whose ID starts with the prefix of its keys.
        first_prefix = (
            (sender >> (self.total_bits - routed_bits)) * n_slices if routed_bits else 0
        )
        prefixes = first_prefix + np.arange(n_slices)
        starts = np.searchsorted(keys, prefixes.view(np.uint64) << (64 - key_bits))
        parts = np.split(keys, starts[1:])
        return pa.table(
            {
                "meeting": prefixes << sender_bits | sender % (1 << sender_bits),
                "sender": np.full(n_slices, sender),
                "first_key": np.array([part[:1].sum() for part in parts]).view(
                    np.int64
                ),
                "gaps": _compress(np.diff(part, prepend=part[:1]) for part in parts),
                "counts": _compress(np.split(counts, starts[1:])),
            }
        )

    def answers(self, slices: DataFrame) -> DataFrame:
        """Return the totals across all senders for each slice's keys. See :func:`decode_totals`."""
        buckets = slices.groupBy("meeting")
        if self.hop * self.bits_per_hop >= self.total_bits:
            return buckets.applyInArrow(_sum_slices, RESPONSE_SCHEMA)

        next_hop = CountExchange(self.total_bits, self.bits_per_hop, self.hop + 1)

        def merge_and_forward(bucket: pa.Table) -> pa.Table:
            group = _SliceGroup(bucket)
            return next_hop.slices(
                bucket["meeting"][0].as_py(), group.keys, group.counts()
            )

        def relay_responses(bucket: pa.Table, responses: pa.Table) -> pa.Table:
            return _SliceGroup(bucket).answer(*decode_totals(responses))

        responses_df = next_hop.answers(
            buckets.applyInArrow(merge_and_forward, SLICE_SCHEMA)
        )
        return buckets.cogroup(responses_df.groupBy("sender")).applyInArrow(
            relay_responses, RESPONSE_SCHEMA
        )


def decode_totals(responses: pa.Table) -> tuple[np.ndarray, int]:
    """Decode all responses to one sender into totals, in the order of its sorted keys.

    Also returns the number of distinct odd keys with a positive count across all senders. Callers
    can count the distinct keys of one category by setting the low bit on only those keys.
    """
    totals = np.concatenate(_decompress(responses.sort_by("meeting")["totals"]))
    return totals.view(np.int64), responses["n_odd"].to_numpy().sum()


def _sum_slices(slices: pa.Table) -> pa.Table:
    group = _SliceGroup(slices)
    totals = group.counts()
    return group.answer(totals, np.count_nonzero(group.keys[totals > 0] & 1))


class _SliceGroup:
    """The slices shuffled to one bucket."""

    def __init__(self, slices: pa.Table) -> None:
        first_keys = slices["first_key"].to_numpy().view(np.uint64)
        parts = [
            first + deltas.cumsum()
            for first, deltas in zip(first_keys, _decompress(slices["gaps"]))
        ]
        self._slices = slices
        self._offsets = lengths_to_offsets([len(part) for part in parts])
        keys = np.concatenate(parts)
        unique_idx, self._places = factorize_hashes(keys)
        self.keys = keys[unique_idx]

    def counts(self) -> np.ndarray:
        totals = np.zeros(len(self.keys), np.uint64)
        np.add.at(
            totals, self._places, np.concatenate(_decompress(self._slices["counts"]))
        )
        return totals

    def answer(self, totals: np.ndarray, n_odd: int) -> pa.Table:
        parts = np.split(totals[self._places], self._offsets[1:-1])
        routing_cols = {name: self._slices[name] for name in ("meeting", "sender")}
        return pa.table(
            {**routing_cols, "totals": _compress(parts), "n_odd": [n_odd] * len(parts)}
        )


def _compress(parts: Iterable[np.ndarray]) -> pa.BinaryArray:
    """Compress 64-bit integer arrays one byte plane at a time, omitting unused high-order planes."""
    compressor = zstandard.ZstdCompressor(level=1)
    compressed = []
    for part in parts:
        n_planes = int(part.max(initial=0)).bit_length() // 8 + 1
        planes = part.view(np.uint8).reshape(-1, 8).T[:n_planes]
        stream = compressor.compressobj(size=planes.size)
        chunks = [bytes([len(planes)])]
        for plane in planes:
            chunks.append(stream.compress(np.ascontiguousarray(plane)))
            chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        compressed.append(b"".join([*chunks, stream.flush()]))
    return pa.array(compressed, pa.binary())


def _decompress(compressed: pa.ChunkedArray) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    parts = []
    for payload in compressed.to_pylist():
        planes = np.frombuffer(decompressor.decompress(payload[1:]), np.uint8)
        parts.append(np.zeros(len(planes) // payload[0], np.uint64))
        for byte_idx, plane in enumerate(planes.reshape(payload[0], -1)):
            parts[-1].view(np.uint8)[byte_idx::8] = plane
    return parts
