"""Working on sorted groups inside a partition, many small groups at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, rows: int = 20_000) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows that hold whole groups of equal ``key``.

    The batches must arrive sorted by ``key``.  Memory is bounded by ``rows``
    plus the largest group.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table[key].to_numpy()
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
            count = table.num_rows - cut
    if count:
        yield pa.Table.from_batches(held)


def pairs_within(keys: np.ndarray, step: int = 2_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of row positions with equal keys, in arrays of about ``step`` pairs; ``keys`` is sorted."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    ends = np.r_[starts[1:], len(keys)]
    last = np.repeat(ends, ends - starts)  # end of each row's group
    partners = last - np.arange(len(keys)) - 1
    total = np.cumsum(partners)
    at = 0
    while at < len(keys):
        done = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, done + step, side="right")))
        count = partners[at:to]
        left = np.repeat(np.arange(at, to), count)
        first = np.repeat(np.cumsum(count) - count, count)
        if len(left):
            yield left, left + 1 + np.arange(len(left)) - first
        at = to


def mapped(function: Callable[[pa.Table], pa.Table | None], key: str, rows: int = 20_000):
    """A ``mapInArrow`` function that applies ``function`` to whole groups of ``key``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, key, rows):
            out = function(table)
            if out is not None and out.num_rows:
                yield from out.combine_chunks().to_batches()

    return apply
