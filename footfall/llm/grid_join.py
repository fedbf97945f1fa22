"""Grid range join that links 64-bit fingerprints within a given Hamming distance.

Each fingerprint is split into segments and embedded as a point whose coordinates are the segments'
popcounts. Flipping a bit moves the point one step along one axis, so the Manhattan distance between
two points is a lower bound on the Hamming distance between their fingerprints.

A single grid over all axes would give each cell tens of thousands of neighbours in range. The axes
are therefore assigned round-robin to a few grids, such that two points in range are at most one
step apart on at least one of them. In each grid, a point is assigned to its home cell (where it is
`resident`) and replicated to the neighbouring cells one step up.

Cells are never truncated. An oversized cell is repeatedly split on disjoint bit masks until every
sub-cell is within capacity. By the pigeonhole principle, two fingerprints that differ in d bits
agree on at least one of any d + 1 disjoint sets of bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from footfall.functions.columns import single_bit
from footfall.operators.joins import spread_join
from footfall.operators.kernels import Batches, merge_components
from footfall.sinks.scratch import materialize, materialize_with_metrics, release

_BITS = 64
_ROWS_AT_ONCE = 100_000
_CELL = ["cell", "free_bits"]


@dataclass(frozen=True)
class GridJoin:
    """Similarity join for a given `max_distance`. The other settings affect only performance."""

    max_distance: int
    segment_bits: int = 4
    cell_capacity: int = 4096

    def __post_init__(self) -> None:
        if self.segment_bits not in (2, 4, 8, 16):
            raise ValueError("segment_bits must be 2, 4, 8 or 16")
        if self.max_distance < 0 or self.cell_capacity < 2**self.max_distance:
            raise ValueError("max_distance must lie between 0 and log2(cell_capacity)")

    def spanning_links(self, points: DataFrame) -> DataFrame:
        """Return edges (a, b) spanning each connected component of the distinct `fingerprint`s.

        Each task emits a spanning forest of the edges it finds, so the output for a dense cluster
        of near-duplicates is roughly linear in its size rather than quadratic.
        """
        assigned = self._placed(points)
        finalized = []
        intermediates = []
        while True:
            oversized, metrics = materialize_with_metrics(
                self._crowded(assigned), cells=count("*")
            )
            intermediates.append(oversized)
            if not metrics["cells"]:
                break
            finalized.append(
                spread_join(assigned, oversized.select(_CELL), _CELL, "left_anti")
            )
            assigned = materialize(
                _split_oversized_cells(spread_join(assigned, oversized, _CELL))
            )
            intermediates.append(assigned)

        find_pairs = partial(_find_pairs_in_cells, self.max_distance, self.segment_bits)
        edges = materialize(
            reduce(DataFrame.unionByName, finalized, assigned)
            .select("cell", "resident", "fingerprint")
            .repartition("cell")
            .sortWithinPartitions("cell", desc("resident"))
            .mapInArrow(find_pairs, "a bigint, b bigint")
            .distinct()
        )
        release(*intermediates)
        return edges

    def _placed(self, points: DataFrame) -> DataFrame:
        """Assign each point to its home cells and replicate it to neighbouring cells."""
        axes = range(_BITS // self.segment_bits)
        segments = [
            shiftright("fingerprint", axis * self.segment_bits) for axis in axes
        ]
        popcounts = [
            bit_count(bits.bitwiseAND(2**self.segment_bits - 1)) for bits in segments
        ]
        embedded = points.withColumns(
            {f"axis_{axis}": popcounts[axis] for axis in axes}
        )

        def assign_cell(grid: int, position: Column, is_resident: bool) -> Column:
            cell = xxhash64(lit(grid), position)
            return struct(cell.alias("cell"), lit(is_resident).alias("resident"))

        # Points that share no cell are at least two steps apart on each grid with replication, and
        # one step apart on a final grid without it. The total exceeds `max_distance`.
        assignments = []
        num_grids = self.max_distance // 2 + 1
        for grid in range(num_grids):
            coords = [
                col(f"axis_{axis}").cast("bigint") for axis in axes[grid::num_grids]
            ]
            strides = [(self.segment_bits + 1) ** index for index in range(len(coords))]
            position = sum(
                (coord * stride for coord, stride in zip(coords, strides)), lit(0)
            )
            assignments.append(assign_cell(grid, position, True))
            if 2 * grid < self.max_distance:
                assignments += [
                    when(
                        coord < self.segment_bits,
                        assign_cell(grid, position + stride, False),
                    )
                    for coord, stride in zip(coords, strides)
                ]
        all_bits_free = lit(-1).cast("bigint").alias("free_bits")
        assigned = embedded.select(
            "fingerprint", all_bits_free, inline(array(*assignments))
        )
        return assigned.filter(col("cell").isNotNull())

    def _crowded(self, assigned: DataFrame) -> DataFrame:
        """Return the oversized cells, with their free bits partitioned into disjoint `masks`."""
        num_masks = self.max_distance + 1
        all_bits = transform(sequence(lit(0), lit(_BITS - 1)), single_bit)
        free_bits = F.filter(
            all_bits, lambda bit: bit.bitwiseAND(col("free_bits")) != 0
        )

        def build_mask(mask_index: Column) -> Column:
            bits = F.filter(free_bits, lambda _, index: index % num_masks == mask_index)
            return aggregate(
                bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
            )

        masks = transform(sequence(lit(0), lit(num_masks - 1)), build_mask).alias(
            "masks"
        )
        cell_sizes = assigned.groupBy(_CELL).count()
        return cell_sizes.filter(col("count") > self.cell_capacity).select(
            *_CELL, masks
        )


def unary_embedding(fingerprints: np.ndarray, segment_bits: int) -> np.ndarray:
    """Encode segment popcounts in unary, so the codes' Hamming distance is Manhattan distance."""
    one = np.uint64(1)
    points = np.zeros_like(fingerprints)
    for shift in range(0, _BITS, segment_bits):
        popcount = np.bitwise_count((fingerprints >> shift) & (2**segment_bits - 1))
        points |= ((one << popcount) - one) << shift
    return points


def _find_pairs_in_cells(
    max_distance: int, segment_bits: int, batches: Batches
) -> Batches:
    """Compare each resident row with the later rows in its cell, vectorized across cells."""
    for table in _rebatch_by_cell(batches):
        cell_ids = table["cell"].to_numpy()
        bits = table["fingerprint"].to_numpy().view(np.uint64)
        nodes, node_index = np.unique(bits.view(np.int64), return_inverse=True)
        roots = np.arange(len(nodes))

        left = np.flatnonzero(table["resident"].to_numpy())
        num_following = (
            np.searchsorted(cell_ids, cell_ids[left], side="right") - left - 1
        )
        order = np.argsort(num_following, kind="stable")
        left = left[order]
        num_following = num_following[order]
        points = unary_embedding(bits, segment_bits)
        left_points = points[left]
        for step in range(1, num_following.max(initial=0) + 1):
            start = np.searchsorted(num_following, step)
            manhattan = np.bitwise_count(
                left_points[start:] ^ points[step:][left[start:]]
            )
            candidates = left[start:][manhattan <= max_distance]
            matches = candidates[
                np.bitwise_count(bits[candidates] ^ bits[candidates + step])
                <= max_distance
            ]
            roots = merge_components(
                roots, node_index[matches], node_index[matches + step]
            )

        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch({"a": nodes[roots[is_non_root]], "b": nodes[is_non_root]})


def _split_oversized_cells(oversized_cell_rows: DataFrame) -> DataFrame:
    mask = col("mask")
    fingerprint = col("fingerprint")
    return oversized_cell_rows.withColumn("mask", explode("masks")).select(
        fingerprint,
        col("free_bits").bitwiseXOR(mask).alias("free_bits"),
        xxhash64("cell", mask, fingerprint.bitwiseAND(mask)).alias("cell"),
        "resident",
    )


def _rebatch_by_cell(batches: Batches) -> Iterator[pa.Table]:
    """Rebatch rows sorted by cell into tables that end on cell boundaries."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= _ROWS_AT_ONCE:
            table = pa.Table.from_batches(pending)
            cell_ids = table["cell"].to_numpy()
            last_cell_start = int(np.searchsorted(cell_ids, cell_ids[-1]))
            yield table[:last_cell_start]
            pending = table[last_cell_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
