"""NumPy and Arrow kernels that run on executors, over the record batches of a partition."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_CHUNK = 1_000_000


def local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map edges (``a``, ``b``, ``a_rank``, ``b_rank``) to (``node``, ``root``), chunk by chunk.

    The root is the lowest-ranked node of the node's component within its chunk.
    """
    chunk, edge_count = [], 0
    for batch in batches:
        chunk.append(batch)
        edge_count += batch.num_rows
        if edge_count >= EDGES_PER_CHUNK:
            yield _find_component_roots(pa.Table.from_batches(chunk))
            chunk, edge_count = [], 0
    if edge_count:
        yield _find_component_roots(pa.Table.from_batches(chunk))


def _find_component_roots(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    a, b = np.split(np.argsort(rank_order)[codes], 2)

    # Union-find: attach each edge's higher root to its lower root, compress paths, and repeat.
    root = np.arange(len(ranks))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})


def minhash_bands(
    sets: pa.ListArray, num_bands: int, width: int, seed: int
) -> pa.ListArray:
    """Compute MinHash LSH band digests for each non-empty set of 64-bit hashes.

    Each set gets ``num_bands`` digests, each combining ``width`` MinHash values.
    """
    hashes = sets.flatten().to_numpy().view(np.uint64)
    lengths = sets.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    rng = np.random.default_rng(seed)
    digests = np.empty((len(sets), num_bands), np.uint64)
    for band in range(num_bands):
        digest = np.zeros(len(sets), np.uint64)
        for mask, multiplier in (
            rng.integers(2**64, size=(width, 2), dtype=np.uint64) | 1
        ):
            min_hashes = np.minimum.reduceat((hashes ^ mask) * multiplier, starts)
            digest = (digest + min_hashes) * multiplier
        digests[:, band] = digest
    offsets = np.arange(0, digests.size + 1, num_bands, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, digests.view(np.int64).ravel())


def describe_runs(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Compute column statistics, yielding one row per run and data column.

    The input has ``_file``, ``_position`` and ``_overlong``, followed by the data columns. A run
    is a batch's consecutive records from one file. Its position is that of its first record.
    """
    for batch in batches:
        run_ends = pc.run_end_encode(batch["_file"]).run_ends.to_pylist()
        for start, end in zip([0, *run_ends], run_ends):
            file, position, overlong, *columns = batch.slice(start, end - start).columns
            run_metadata = {
                "_file": file[0].as_py(),
                "_position": position[0].as_py(),
                "_overlong": pc.first(overlong).as_py(),
                "row_count": end - start,
            }
            rows = [
                run_metadata | {"ordinal": n} | _summarise_cells(cells)
                for n, cells in enumerate(columns, 1)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)


def _summarise_cells(cells: pa.Array) -> dict:
    if cells.type not in (pa.string(), pa.large_string()):
        return {"filled_cells": len(cells) - cells.null_count}
    lengths = pc.utf8_length(cells).fill_null(0).to_numpy()
    non_empty_indices = np.flatnonzero(lengths)
    if not non_empty_indices.size:
        return {"filled_cells": 0}
    return {
        "filled_cells": non_empty_indices.size,
        "text_length": int(lengths.sum(dtype=np.int64)),
        "first_text": cells[int(non_empty_indices[0])].as_py(),
        "last_text": cells[int(non_empty_indices[-1])].as_py(),
    }
