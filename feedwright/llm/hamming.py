"""Link 64-bit fingerprints within a small Hamming distance, using meet-in-the-middle ball hashing.

Two fingerprints are within the radius if and only if they share a variant halfway between them. Each fingerprint emits
all its variants within half the radius, the variants are shuffled, and fingerprints whose variants collide are linked.

An odd radius requires one of the two fingerprints to flip an extra bit. Fingerprints at an odd distance differ in
parity, so only the one with an even popcount does so. A majority of the differing bits are either at even or at odd
positions, so this outer shell only needs flips whose positions are all even or all odd. At radius 3 this reduces the
average number of variants per fingerprint from 2,081 to 561 without missing any match.

The shuffle key is a variant's *cell*: the variant XOR-folded to the fewest bits that still keep cells small. Every bit
contributes to the key, so even a dense cluster of near duplicates is spread over many cells. One flip changes only one
key bit, however, so a fingerprint's variants fall into few cells and are shuffled as a single row per cell.
"""

from collections import defaultdict
from functools import reduce
from itertools import combinations
from math import ceil, log2
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, shiftrightunsigned, split

from feedwright.llm.components import link_to_min_node

FINGERPRINT_BITS = 64
# Beyond this radius a fingerprint has over 40,000 variants.
MAX_RADIUS = 5
VARIANTS_PER_CELL = 1_000_000
CELLS_PER_TASK = 64


def link_fingerprints(
    fingerprints: DataFrame, radius: int, variants_per_cell: int = VARIANTS_PER_CELL
) -> DataFrame:
    """Return edges ``a``, ``b`` that give the same connected components as all fingerprint pairs within ``radius``.

    The ``fingerprint`` column holds distinct longs. Each cell emits fewer edges than it has fingerprints, so the
    output size stays linear even for dense clusters.
    """
    ball = _HammingBall(radius, fingerprints.count(), variants_per_cell)
    cell_offsets = explode(
        split(lit(",".join(map(str, ball.steps))), ",").cast("array<long>")
    )
    cell = _xor_fold(col("fingerprint"), ball.cell_bits).bitwiseXOR(col("step"))
    exploded = fingerprints.select(
        "fingerprint", cell_offsets.alias("step")
    ).withColumn("cell", cell)
    # Partition explicitly: AQE sizes a stage by its input bytes and cannot know how many variants they expand to.
    num_partitions = max(
        (1 << ball.cell_bits) // CELLS_PER_TASK,
        fingerprints.sparkSession.sparkContext.defaultParallelism,
    )

    def link_cell(rows: pa.Table) -> pa.Table:
        return pa.table(
            ball.links(
                rows["fingerprint"].to_numpy().view(np.uint64), rows["step"].to_numpy()
            )
        )

    return (
        exploded.repartition(num_partitions, "cell")
        .groupBy("cell")
        .applyInArrow(link_cell, "a long, b long")
        .distinct()
    )


class _HammingBall:
    """Bit masks that generate a fingerprint's variants, grouped by *step*: the XOR offset from its cell to theirs.

    Inner masks flip up to half the radius in bits. Outer masks form the extra shell needed for an odd radius.
    """

    def __init__(self, radius: int, fingerprint_count: int, variants_per_cell: int):
        self._radius, half_radius = radius, radius // 2
        inner = [
            flips
            for size in range(half_radius + 1)
            for flips in combinations(range(FINGERPRINT_BITS), size)
        ]
        bit_groups = (
            (range(0, FINGERPRINT_BITS, 2), range(1, FINGERPRINT_BITS, 2))
            if radius % 2
            else ()
        )
        outer = [
            flips
            for bit_group in bit_groups
            for flips in combinations(bit_group, half_radius + 1)
        ]
        cell_count = (
            fingerprint_count * (len(inner) + len(outer) / 2) / variants_per_cell
        )
        # An even key width keeps even and odd bit positions separate, which limits the number of distinct offsets.
        self.cell_bits = 2 * ceil(log2(max(cell_count, 16)) / 2)
        self._inner, self._outer = self._by_step(inner), self._by_step(outer)
        self.steps = sorted({*self._inner, *self._outer})

    def links(
        self, fingerprints: np.ndarray, cell_offsets: np.ndarray
    ) -> pa.RecordBatch:
        """Return edges connecting the fingerprints that share a variant in the cell their offsets map them to.

        A fingerprint that generates a variant with an inner mask is within the radius of all others that emit it. The
        first such fingerprint acts as a hub and the others are paired only with it, so a hot variant yields no more
        pairs than it has fingerprints.
        """
        inner, inner_sources = _generate_cell_variants(
            fingerprints, cell_offsets, self._inner
        )
        has_even_parity = np.bitwise_count(fingerprints) % 2 == 0
        outer, outer_sources = _generate_cell_variants(
            fingerprints, np.where(has_even_parity, cell_offsets, -1), self._outer
        )
        matches = (
            pc.index_in(np.concatenate([inner, outer]), value_set=pa.array(inner))
            .fill_null(-1)
            .to_numpy()
        )
        sources = np.concatenate([inner_sources, outer_sources])[matches >= 0]
        hubs = inner_sources[matches[matches >= 0]]
        pairs = np.unique((sources << 32 | hubs)[sources != hubs])
        left = fingerprints[pairs >> 32]
        right = fingerprints[pairs & 0xFFFFFFFF]
        within_radius = np.bitwise_count(left ^ right) <= self._radius
        return link_to_min_node(
            left[within_radius].view(np.int64), right[within_radius].view(np.int64)
        )

    def _by_step(self, all_flips: list[tuple[int, ...]]) -> dict[int, np.ndarray]:
        masks_by_offset = defaultdict(list)
        for flips in all_flips:
            masks_by_offset[
                reduce(xor, (1 << bit % self.cell_bits for bit in flips), 0)
            ].append(sum(1 << bit for bit in flips))
        return {
            offset: np.array(masks, np.uint64)
            for offset, masks in masks_by_offset.items()
        }


def _generate_cell_variants(
    fingerprints: np.ndarray,
    cell_offsets: np.ndarray,
    masks_by_offset: dict[int, np.ndarray],
) -> tuple[np.ndarray, ...]:
    """Return the variants in one cell and the index of each variant's source fingerprint."""
    variants = [np.empty(0, np.uint64)]
    sources = [np.empty(0, np.int64)]
    for offset, masks in masks_by_offset.items():
        indices = np.flatnonzero(cell_offsets == offset)
        variants.append(np.bitwise_xor.outer(fingerprints[indices], masks).ravel())
        sources.append(np.repeat(indices, len(masks)))
    return np.concatenate(variants), np.concatenate(sources)


def _xor_fold(value: Column, bits: int) -> Column:
    parts = (
        shiftrightunsigned(value, shift) for shift in range(0, FINGERPRINT_BITS, bits)
    )
    return reduce(lambda acc, part: acc.bitwiseXOR(part), parts).bitwiseAND(
        (1 << bits) - 1
    )
