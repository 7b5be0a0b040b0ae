"""Rows that share a key, compared with each other in one task without a loop over pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

BATCH_BYTES = 1 << 25


def whole_tiles(batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES) -> Iterator[pa.Table]:
    """Join batches that are sorted by ``tile`` into tables of about ``limit`` bytes that split no tile."""
    held, size, wanted = [], 0, limit
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size < wanted:
            continue
        table = pa.Table.from_batches(held)
        tiles = table.column("tile").to_numpy()
        # The last tile may go on in the next batch.
        cut = int(np.searchsorted(tiles, tiles[-1]))
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
        size = sum(part.nbytes for part in held)
        wanted = size + limit
    if held:
        yield pa.Table.from_batches(held)


def _roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    found = parents[nodes]
    while (above := parents[found]).tobytes() != found.tobytes():
        found = above
    parents[nodes] = found
    return found


def tie_rows(tiles: np.ndarray, alike: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that join what is connected within each tile, fewer than there are rows.

    ``tiles`` is sorted; ``alike`` tells which of the given rows and their
    partners are linked. Each row is compared with the row ``step`` places on,
    for every ``step`` at which some tile still has rows; pairs that are
    connected already are left out.
    """
    parents, left, step = np.arange(len(tiles)), np.arange(len(tiles)), 0
    while True:
        step += 1
        left = left[left + step < len(tiles)]
        left = left[tiles[left] == tiles[left + step]]
        if not len(left):
            break
        pairs = left[_roots(parents, left) != _roots(parents, left + step)]
        pairs = pairs[alike(pairs, pairs + step)]
        while len(pairs):
            one, two = _roots(parents, pairs), _roots(parents, pairs + step)
            apart = one != two
            pairs, one, two = pairs[apart], one[apart], two[apart]
            np.minimum.at(parents, np.maximum(one, two), np.minimum(one, two))
    roots = _roots(parents, np.arange(len(tiles)))
    tied = np.flatnonzero(roots != np.arange(len(tiles)))
    return tied, roots[tied]
