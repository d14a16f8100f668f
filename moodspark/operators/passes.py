"""Numeric passes over training rows that run inside Spark tasks.

A model is a pair ``(ids, weights)`` of arrays, ids ascending; features it
lacks weigh 0.  Hashed feature ids bound its size, so models travel to the
tasks as ``{cfg: model}``, in a broadcast variable or in :class:`SavedModels`.
Rows arrive as Arrow batches with ``y`` and the list ``features``, and are
never exploded in Spark.
"""

from __future__ import annotations

import math
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pfs
import pyarrow.parquet as pq

Model = tuple[np.ndarray, np.ndarray]
# By configuration: features, their residuals and their numbers of occurrences.
Sums = dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]

GRADIENT_SCHEMA = "cfg bigint, feature int, residual double, n bigint"
CHANGE_SCHEMA = "cfg bigint, feature int, delta double"
CORRECT_SCHEMA = "cfg bigint, draw int, n bigint, correct bigint"


def sigmoid(s: float) -> float:
    """Logistic function without overflow for large magnitudes."""
    if s >= 0:
        return 1.0 / (1.0 + math.exp(-s))
    e = math.exp(s)
    return e / (1.0 + e)


def look_up(model: Model, features: np.ndarray) -> np.ndarray:
    """The weight of every feature."""
    ids, weights = model
    if not len(ids):
        return np.zeros(len(features))
    at = np.minimum(np.searchsorted(ids, features), len(ids) - 1)
    return np.where(ids[at] == features, weights[at], 0.0)


def model_of(table: pa.Table) -> Model:
    """A model from ``(feature, weight)`` rows; weights of a repeated feature add up."""
    ids, place = np.unique(table.column("feature").to_numpy(), return_inverse=True)
    return ids, np.bincount(place, table.column("weight").to_numpy(), len(ids))


def models_of(table: pa.Table, configs: list[int]) -> dict[int, Model]:
    """Models by configuration from ``(cfg, feature, weight)`` rows."""
    cfg, feature, weight = (table.column(c).to_numpy() for c in ("cfg", "feature", "weight"))
    models = {}
    for c in configs:
        own = np.flatnonzero(cfg == c)
        ids = feature[own]
        if (ids[1:] < ids[:-1]).any():
            order = np.argsort(ids)
            own, ids = own[order], ids[order]
        models[c] = ids, weight[own]
    return models


def _file_system(folder: str) -> tuple[pfs.FileSystem, str]:
    """Arrow's file system for a folder that Hadoop names, and the path there."""
    scheme, _, rest = folder.partition(":")
    if scheme == "file":
        return pfs.LocalFileSystem(), "/" + rest.lstrip("/")
    return pfs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


class SavedModels:
    """Models in a shared folder of ``(cfg, feature, weight)`` Parquet files.

    Every task reads them there, so they never pass through the driver.
    ``value`` has them by configuration, as a broadcast variable would.
    """

    def __init__(self, folder: str, configs: list[int]):
        self.folder, self.configs, self._held = folder, configs, None

    def __iter__(self) -> Iterator[int]:
        return iter(self.configs)

    def only(self, configs: list[int]) -> SavedModels:
        """Some of the models."""
        return SavedModels(self.folder, configs)

    def between(self, low: int | None, high: int | None) -> dict[int, Model]:
        """The models' features from ``low`` to below ``high``; None is no limit."""
        limits = [("feature", sign, edge) for sign, edge in ((">=", low), ("<", high)) if edge is not None]
        fs, path = _file_system(self.folder)
        return models_of(pq.read_table(path, filesystem=fs, partitioning=None, filters=limits or None), self.configs)

    @property
    def value(self) -> dict[int, Model]:
        if self._held is None:
            self._held = self.between(None, None)
        return self._held


def moved(model: Model, features: np.ndarray, gradient: np.ndarray, lr: float, reg: float) -> Model:
    """The model after ``w += lr * (gradient - 2 reg w)`` on ``features``; other weights stay."""
    ids = np.union1d(model[0], features)
    weights = look_up(model, ids)
    at = np.searchsorted(ids, features)
    weights[at] += lr * (gradient - 2.0 * reg * weights[at])
    return ids, weights


def _flat(features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row number and feature id of every occurrence in a list column."""
    row = np.repeat(np.arange(len(features)), features.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    values = features.flatten()
    if values.null_count:
        row, values = row[values.is_valid().to_numpy(zero_copy_only=False)], values.drop_null()
    return row, values.to_numpy(zero_copy_only=False)


def _batch(schema: str, *columns: np.ndarray) -> pa.RecordBatch:
    types = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64()}
    fields = [f.split() for f in schema.split(", ")]
    arrays = [pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)]
    return pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in fields])


def gradient_pass(models, draws: dict[int, list[int]]) -> Callable:
    """Residuals and occurrence counts by feature, one set per batch of rows and configuration.

    A row's ``draw`` names the sample it belongs to; ``draws`` lists the
    configurations that learn from each sample.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y, draw = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("y", "draw"))
            rows, features = _flat(batch.column("features"))
            for number, configs in draws.items():
                own = draw[rows] == number
                if not own.any():
                    continue
                row = rows[own]
                used, place = np.unique(features[own], return_inverse=True)
                n = np.bincount(place)
                for cfg in configs:
                    score = np.bincount(row, look_up(models.value[cfg], used)[place], len(y))
                    miss = y - 1.0 / (1.0 + np.exp(-np.clip(score, -700, 700)))
                    yield _batch(GRADIENT_SCHEMA, np.full(len(used), cfg), used, np.bincount(place, miss[row]), n)

    return run


def _draws(keys: np.ndarray, number: int) -> np.ndarray:
    """Draw ``number`` of each key, in (0, 1]: a hash, so that retries and other partitionings give the same."""
    x = keys.astype(np.uint64) + np.uint64((number + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(float) / 2**53 + 2.0**-54


def sampled_steps(keys: np.ndarray, fraction: float, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and steps of independent samples that keep each row with probability ``fraction`` < 1.

    The number of steps between two samples that hold a row is drawn, so a row
    costs as many draws as it has samples, not one for every step.
    """
    rows, at, number, found = np.arange(len(keys)), np.full(len(keys), -1.0), 0, []
    while len(rows):
        at = at + 1 + np.floor(np.log(_draws(keys[rows], number)) / np.log1p(-fraction))
        rows, at, number = rows[at < steps], at[at < steps], number + 1
        found.append((rows, at.astype(np.int32)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (rows, rows.astype(np.int32))


def sample_pass(plans: dict[int, tuple[float, int]]) -> Callable:
    """Every row once for each step whose sample holds it; ``plans`` has fraction and steps by ``draw``.

    Rows come with a hash of the seed and the row's keys in ``key_<draw>``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for draw, (fraction, steps) in plans.items():
                rows, step = sampled_steps(batch.column(f"key_{draw}").to_numpy(), fraction, steps)
                for at in range(0, len(rows), 10_000):
                    own = batch.select(["y", "features"]).take(pa.array(rows[at : at + 10_000]))
                    columns = [pa.array(np.full(own.num_rows, draw, np.int32)), *own.columns, pa.array(step[at : at + 10_000])]
                    yield pa.RecordBatch.from_arrays(columns, ["draw", "y", "features", "step"])

    return run


def merged(a: Sums, b: Sums) -> Sums:
    """Both sums by configuration, added by feature."""
    out = dict(a)
    for cfg, sums in b.items():
        if cfg in out:
            features, residual, n = (np.concatenate(pair) for pair in zip(out[cfg], sums))
            features, place = np.unique(features, return_inverse=True)
            sums = features, np.bincount(place, residual), np.bincount(place, n)
        out[cfg] = sums
    return out


def file_pass(models, draws: dict[int, list[int]], edges: list[int]) -> Callable:
    """The sums of :func:`gradient_pass` over whole Parquet files, given as ``(path, content)``.

    They come cut at the features ``edges``, as ``(number of the range, sums)``.
    """
    sums_of = gradient_pass(models, draws)

    def run(files: Iterator[tuple[str, bytes]]) -> Iterator[tuple[int, Sums]]:
        total: Sums = {}
        for _, content in files:
            rows = pq.ParquetFile(pa.BufferReader(content)).iter_batches(10_000)
            for part in sums_of(rows):
                cfg, *sums = (c.to_numpy() for c in part.columns)
                total = merged(total, {int(cfg[0]): tuple(sums)})
        cuts = {cfg: [0, *np.searchsorted(sums[0], edges), len(sums[0])] for cfg, sums in total.items()}
        for number in range(len(edges) + 1):
            yield number, {cfg: tuple(c[cuts[cfg][number] : cuts[cfg][number + 1]] for c in sums) for cfg, sums in total.items()}

    return run


def moving_pass(models: SavedModels, rates: dict[int, tuple[float, float]], edges: list[int], folder: str) -> Callable:
    """Add up the sums of one range of features, and write its moved weights to ``folder``.

    A file gets its name when it is complete, so a repeated task replaces it.
    """

    def run(number: int, parts: Iterator[tuple[int, Sums]]) -> Iterator[None]:
        total: Sums = {}
        for _, sums in parts:
            total = merged(total, sums)
        own = models.between(*[None, *edges, None][number : number + 2])
        for cfg, (features, residual, n) in total.items():
            own[cfg] = moved(own[cfg], features, residual / n, *rates[cfg])
        columns = {
            "cfg": pa.array(np.concatenate([np.full(len(ids), cfg) for cfg, (ids, _) in own.items()]), pa.int64()),
            "feature": pa.array(np.concatenate([ids for ids, _ in own.values()]), pa.int32()),
            "weight": pa.array(np.concatenate([weights for _, weights in own.values()]), pa.float64()),
        }
        fs, path = _file_system(folder)
        fs.create_dir(path)
        draft = f"{path}/_{uuid.uuid4().hex}"
        pq.write_table(pa.table(columns), draft, filesystem=fs, use_dictionary=["cfg"])
        fs.move(draft, f"{path}/part-{number:05d}.parquet")
        return iter(())

    return run


def score_pass(models, by: str | None = None) -> Callable:
    """Rows with the sum of their features' weights in ``score`` instead of the features.

    The column ``by`` names the model of each row; without it there is one model, 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, features = _flat(batch.column("features"))
            own = batch.column(by).to_numpy() if by else np.zeros(batch.num_rows, int)
            scores = np.zeros(batch.num_rows)
            for number in np.unique(own).tolist():
                mine = own[row] == number
                scores += np.bincount(row[mine], look_up(models.value[number], features[mine]), batch.num_rows)
            carried = batch.drop_columns(["features"])
            yield pa.RecordBatch.from_arrays([*carried.columns, pa.array(scores, pa.float64())], [*carried.schema.names, "score"])

    return run


def correct_pass(models) -> Callable:
    """Per batch of rows, ``draw`` and configuration, how many rows the model classifies as labelled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = batch.column("y").to_numpy(zero_copy_only=False)
            draws, draw = np.unique(batch.column("draw").to_numpy(), return_inverse=True)
            row, features = _flat(batch.column("features"))
            for cfg, model in models.value.items():
                right = (np.bincount(row, look_up(model, features), len(y)) > 0) == (y == 1)
                yield _batch(CORRECT_SCHEMA, np.full(len(draws), cfg), draws, np.bincount(draw), np.bincount(draw, right).astype(int))

    return run


def shard_pass(models, rates: dict[int, tuple[float, float]]) -> Callable:
    """Per-row training of whole shards; returns each touched feature's change per shard.

    Rows come sorted by ``(cfg, shard)`` and, within a shard, in training
    order.  Per row, ``p`` is computed once from the current weights; then
    every occurrence in turn applies ``w += lr * (y - p - 2 reg w)``, so a
    repeated feature sees its own earlier update.  Only the weights that the
    shard touches are held.
    """

    def changes(cfg: int, own: dict[int, float]) -> pa.RecordBatch:
        features = np.fromiter(own, np.int64, len(own))
        delta = np.fromiter(own.values(), float, len(own)) - look_up(models.value[cfg], features)
        return _batch(CHANGE_SCHEMA, np.full(len(own), cfg), features, delta)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, own = None, {}
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("cfg", "shard", "y", "features"))
            for cfg, shard, y, features in zip(*columns):
                if (cfg, shard) != stream:
                    if own:
                        yield changes(stream[0], own)
                    stream, own = (cfg, shard), {}
                    ids, weights = models.value[cfg]
                    lr, reg = rates[cfg]
                features = [f for f in features or [] if f is not None]
                for f in features:
                    if f not in own:
                        at = bisect_left(ids, f)
                        own[f] = float(weights[at]) if at < len(ids) and ids[at] == f else 0.0
                miss = y - sigmoid(sum(own[f] for f in features))
                for f in features:
                    own[f] += lr * (miss - 2.0 * reg * own[f])
        if own:
            yield changes(stream[0], own)

    return run
