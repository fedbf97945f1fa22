"""NumPy kernels that run on executors, each over a bounded partition of a matrix or graph.

The module is pickled by value, so executors need NumPy and PyArrow but not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

OVERLAP_SCHEMA = (
    "company int, audience bigint, peer array<int>, peer_audience array<bigint>, "
    "shared array<bigint>"
)

_CELLS_PER_STEP = 1 << 20
_OVERLAPS_PER_STEP = 1 << 17
_WHOLE_VISITOR = 1 << 20

# Spark batches thousands of rows at a time, so rows must be short to keep Arrow batches small.
_CELLS_PER_PIECE = 128


class OverlapRow(NamedTuple):
    """One company's non-zero entries in the sparse matrix of shared visitors."""

    company: int
    audience: int
    peer: np.ndarray
    peer_audience: np.ndarray
    shared: np.ndarray


def multiply_shard(company_count: int, damped: bool, batches: Batches) -> Batches:
    """Compute a shard's overlap rows, in chunks, from each visitor's (company, audience) arrays.

    If `damped`, a visitor of k companies adds 1 / (k - 1) to each pair, in units of 2 ** -20.
    """
    baskets, sizes, audiences = _read_baskets(company_count, batches)
    offsets = np.cumsum(sizes) - sizes
    visitors = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[
        np.argsort(baskets)
    ]

    def count_overlaps(indices: np.ndarray) -> np.ndarray:
        lengths, weights = sizes[indices], None
        if damped:
            weights = np.repeat(
                np.ceil(_WHOLE_VISITOR / np.maximum(lengths - 1, 1)), lengths
            )
        co_visited = baskets[_concatenated_ranges(offsets[indices], lengths)]
        return np.bincount(co_visited, weights, company_count).astype(np.int64)

    def generate_chunks() -> Iterator[OverlapRow]:
        for company, indices in enumerate(
            np.split(visitors, np.cumsum(np.bincount(baskets)))
        ):
            if not len(indices):
                continue
            step = np.cumsum(sizes[indices]) // _OVERLAPS_PER_STEP
            shared = sum(
                map(
                    count_overlaps, np.split(indices, np.flatnonzero(np.diff(step)) + 1)
                )
            )
            shared[company] = 0
            all_peers = np.flatnonzero(shared)
            for start in range(0, max(len(all_peers), 1), _CELLS_PER_PIECE):
                peers = all_peers[start : start + _CELLS_PER_PIECE]
                yield OverlapRow(
                    company, audiences[company], peers, audiences[peers], shared[peers]
                )

    yield from _write_rows(generate_chunks())


def add_shards(company_count: int, closest: int | None, batches: Batches) -> Batches:
    """Sum per-shard overlap rows, optionally keeping only the `closest` most similar peers.

    The input must be sorted by company.
    """
    audiences = np.zeros(company_count, np.int64)

    def merge_rows(partial_rows: Iterable[OverlapRow]) -> OverlapRow:
        shared = np.zeros(company_count, np.int64)
        for row in partial_rows:
            shared[row.peer] += row.shared
            audiences[row.peer] = row.peer_audience
        peers = np.flatnonzero(shared)
        if closest is not None:
            similarity = shared[peers] / (
                row.audience + audiences[peers] - shared[peers]
            )
            peers = peers[np.argsort(-similarity, kind="stable")[:closest]]
        return OverlapRow(
            row.company, row.audience, peers, audiences[peers], shared[peers]
        )

    by_company = groupby(_read_rows(batches), key=lambda row: row.company)
    yield from _write_rows(merge_rows(partial_rows) for _, partial_rows in by_company)


def best_unread(
    matrix: Broadcast, first_company: int, n: int, batches: Batches
) -> Batches:
    """Yield the top `n` recommendations for each (ip, basket) row within one block of companies.

    A company's score is the sum of its rates over the basket plus its prior, which is its share
    of all visitor-company pairs.
    """
    rates, prior = matrix.value
    chunk_size = max(1, _CELLS_PER_STEP // max(len(prior), 1))
    for batch in batches:
        # Sort by descending basket size so that baskets with a k-th item form a chunk's prefix.
        batch = batch.take(np.argsort(-batch["basket"].value_lengths().to_numpy()))
        for chunk in (
            batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
        ):
            sizes = chunk["basket"].value_lengths().to_numpy()
            visited = chunk["basket"].flatten()
            offsets = np.cumsum(sizes) - sizes
            visited = visited.to_numpy()
            scores = np.tile(prior, (len(chunk), 1))
            for position, row_count in enumerate(
                np.searchsorted(-sizes, -np.arange(sizes[0]))
            ):
                scores[:row_count] += rates[visited[offsets[:row_count] + position]]

            visitors = np.arange(len(chunk))
            for _ in range(min(n, len(prior))):
                best = scores.argmax(axis=1).astype(np.int32)
                score, scores[visitors, best] = scores[visitors, best], -np.inf
                columns = {
                    "ip": chunk["ip"],
                    "company": best + first_company,
                    "score": score,
                }
                yield pa.record_batch(columns).filter(np.isfinite(score))


def best_moves(
    community: np.ndarray, strengths: np.ndarray, batches: Batches
) -> Batches:
    """Find the community with the highest modularity gain for each (node, peer, weight) row.

    `strengths` holds each community's total edge weight. The output also includes the `gain` and
    the node's contribution to the current `modularity`.
    """
    total, size = strengths.sum(), len(strengths)
    chunk_size = max(1, _CELLS_PER_STEP // size)
    for batch in batches:
        for chunk in (
            batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
        ):
            node = chunk["node"].to_numpy()
            rows = np.arange(len(chunk))
            peer, weight = (
                chunk[name].flatten().to_numpy() for name in ("peer", "weight")
            )
            edge_row = np.repeat(rows, chunk["peer"].value_lengths())
            link_weights = np.bincount(
                edge_row * size + community[peer], weight, len(chunk) * size
            )
            link_weights = link_weights.reshape(len(chunk), size)
            self_loop = np.bincount(
                edge_row, weight * (peer == node[edge_row]), len(chunk)
            )
            strength = link_weights.sum(axis=1)
            current = community[node]

            modularity = (link_weights - np.outer(strength / total, strengths)) / total
            base = (
                modularity[rows, current]
                - (self_loop - strength * strength / total) / total
            )
            score = np.where(link_weights > 0, modularity, -np.inf)
            score[rows, current] = base
            best = np.where(
                score.max(axis=1) > base, score.argmax(axis=1), current
            ).astype(np.int32)
            gain = 2 * (score[rows, best] - base)
            yield pa.record_batch(
                {
                    "node": node,
                    "best": best,
                    "gain": gain,
                    "modularity": modularity[rows, current],
                }
            )


def correlate_tile(threshold: float, rows: pa.Table, columns: pa.Table) -> pa.Table:
    """Correlate two (key, series) tables and return the key pairs at or above `threshold`."""
    correlation = np.zeros((rows.num_rows, columns.num_rows))
    if correlation.size:
        correlation = _standardize(rows) @ _standardize(columns).T
    left, right = np.nonzero(correlation >= threshold)
    return pa.table(
        {
            "a": rows["key"].take(left),
            "b": columns["key"].take(right),
            "correlation": np.minimum(correlation[left, right], 1.0),
        }
    )


def local_components(batches: Batches) -> Batches:
    """Find the connected components of one partition's edges (a, b, order_a, order_b).

    Each node is mapped to the lowest-ordered node in its component.
    """
    edges = _batches_to_table(batches)
    if edges is None:
        return
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    order = np.empty(len(endpoints.dictionary), np.int64)
    order[endpoints.indices] = np.concatenate([edges["order_a"], edges["order_b"]])
    sort_indices = np.argsort(order)
    nodes = endpoints.dictionary.take(sort_indices)
    a, b = np.split(np.argsort(sort_indices)[endpoints.indices], 2)

    root = merge_components(np.arange(len(nodes)), a, b)
    yield pa.record_batch({"node": nodes, "root": nodes.take(root)})


def merge_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components in `root` along edges (a, b), using the lowest node as each root."""
    while (root[a] != root[b]).any():
        root = root.copy()
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _batches_to_table(batches: Batches) -> pa.Table | None:
    non_empty = [batch for batch in batches if batch.num_rows]
    return pa.Table.from_batches(non_empty) if non_empty else None


def _concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    ends = np.cumsum(lengths)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)


def _standardize(table: pa.Table) -> np.ndarray:
    series = (
        table["series"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )
    centred = series - series.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    values = column.values.to_numpy()
    offsets = column.offsets.to_numpy()
    return (values[start:stop] for start, stop in zip(offsets, offsets[1:]))


def _read_baskets(company_count: int, batches: Batches) -> tuple[np.ndarray, ...]:
    """Return the flattened visitor baskets, the basket sizes and each company's audience size."""
    audiences = np.zeros(company_count, np.int64)
    baskets = [np.empty(0, np.int32)]
    sizes = [np.empty(0, np.int32)]
    for batch in batches:
        # Copy, because a view would keep the whole batch in memory.
        baskets.append(batch["company"].flatten().to_numpy().copy())
        sizes.append(batch["company"].value_lengths().to_numpy())
        audiences[baskets[-1]] = batch["audience"].flatten().to_numpy()
    return np.concatenate(baskets), np.concatenate(sizes), audiences


def _read_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[OverlapRow]:
    for batch in batches:
        list_columns = (
            _lists(batch[name]) for name in ("peer", "peer_audience", "shared")
        )
        yield from map(
            OverlapRow,
            batch["company"].to_numpy(),
            batch["audience"].to_numpy(),
            *list_columns,
        )


def _write_rows(rows: Iterable[OverlapRow]) -> Batches:
    buffer, cell_count = [], 0
    for row in rows:
        buffer.append(row)
        cell_count += len(row.peer) + 1
        if cell_count >= _OVERLAPS_PER_STEP:
            yield _rows_to_batch(buffer)
            buffer, cell_count = [], 0
    if buffer:
        yield _rows_to_batch(buffer)


def _rows_to_batch(rows: list[OverlapRow]) -> pa.RecordBatch:
    company, audience, peer, peer_audience, shared = zip(*rows)
    offsets = pa.array(np.cumsum([0, *map(len, peer)]), pa.int32())

    def to_list_array(
        arrays: tuple[np.ndarray, ...], value_type: pa.DataType
    ) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            offsets, pa.array(np.concatenate(arrays), value_type)
        )

    return pa.record_batch(
        {
            "company": pa.array(company, pa.int32()),
            "audience": pa.array(audience, pa.int64()),
            "peer": to_list_array(peer, pa.int32()),
            "peer_audience": to_list_array(peer_audience, pa.int64()),
            "shared": to_list_array(shared, pa.int64()),
        }
    )
