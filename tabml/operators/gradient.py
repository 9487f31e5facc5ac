"""Batched gradient passes over a cached design table.

Iterative trainers keep rows on the executors and ship only weights to them.
Every step is one Spark job: each partition scores its rows under all M
models at once (a D×M weight matrix), and returns the partial sums the update
rules need — class-split gradients, losses and confusion counts, split into
each model's training and validation rows.  The partial vectors (O(D·M)
numbers each, independent of the row count) are added in a tree, and the
driver applies the update.  A whole grid search or k-fold run therefore costs one
scan per step, not one per model.

Rows are first compressed: identical design rows (with the same label and
group) collapse into one row with a multiplicity ``n``.  Survey answers are
coded, so this shrinks the table by orders of magnitude at scale while every
sum stays exact; a design without repeats simply keeps multiplicity 1.
A pass scores equal rows of all labels and groups once, so its cost depends on
the number of different designs and not on the number of folds.

Model membership is given by a ``holdout`` group per model: a model trains
on rows whose group differs from its holdout and validates on rows in it.
Holdout −1 trains on every row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Z_CLIP = 30.0
LOG_EPS = 1e-12
# Beyond this many partitions the partial sums are added in a two-level tree.
TREE_ABOVE = 64
# Work per task of a pass, in (compressed row × model) pairs.
ROW_MODELS_PER_TASK = 100_000
# Scores, in (row × model) pairs, that are computed at once.
CACHED_VALUES = 100_000

# Order of the per-model scalar sums in a pass result.
_SCALARS = [
    "n1", "n0",                      # training rows per class
    "loss_t", "loss_v", "nv",        # cross-entropy sums; validation rows
    "sp_t", "sp_v",                  # softplus(z) - y z sums
    "tp_t", "fp_t", "fn_t",          # confusion counts at p >= 0.5, training rows
    "tp_v", "fp_v", "fn_v",          # the same on validation rows
    "nv1",                           # validation positives
]


@dataclass
class PassResult:
    """Sums of one pass; arrays are (D, M) for gradients and (M,) for the rest."""

    g1: np.ndarray
    g0: np.ndarray
    s: dict[str, np.ndarray]

    def gradient(self, w: np.ndarray, lam: np.ndarray, balanced: np.ndarray | None = None) -> np.ndarray:
        """Mean data gradient over each model's training rows plus 2λw.

        With ``balanced`` set for a model, rows carry the class weight
        N / (2·max(1, n_class)), normalised by the weight sum.
        """
        n1, n0 = self.s["n1"], self.s["n0"]
        n = n1 + n0
        plain = (self.g1 + self.g0) / np.maximum(n, 1.0)
        if balanced is not None and balanced.any():
            v1 = n / (2.0 * np.maximum(1.0, n1))
            v0 = n / (2.0 * np.maximum(1.0, n0))
            wsum = v1 * n1 + v0 * n0
            weighted = (v1 * self.g1 + v0 * self.g0) / np.where(wsum > 0, wsum, 1.0)
            plain = np.where(balanced[None, :], weighted, plain)
        return plain + 2.0 * lam[None, :] * w

    def train_loss(self) -> np.ndarray:
        return self.s["loss_t"] / np.maximum(self.s["n1"] + self.s["n0"], 1.0)

    def val_loss(self) -> np.ndarray:
        return self.s["loss_v"] / np.maximum(self.s["nv"], 1.0)


@dataclass
class Block:
    """Some rows of the design, sorted by class and group.

    A column with at most 256 different values is held as one byte per row and a table of its values.
    """

    coded: list[int]          # positions of the columns held as codes
    codes: np.ndarray         # (coded columns, rows)
    values: list[np.ndarray]  # the values of each coded column
    plain: list[int]          # positions of the other columns
    columns: np.ndarray       # (other columns, rows)
    y: np.ndarray
    g: np.ndarray
    n: np.ndarray

    @classmethod
    def of(cls, mat: np.ndarray) -> Block:
        """From rows of features, class, group and multiplicity."""
        mat = mat[np.lexsort((mat[:, -2], mat[:, -3]))]
        coded, codes, values, plain = [], [np.empty((0, len(mat)), np.uint8)], [], []
        for j in range(mat.shape[1] - 3):
            found, code = np.unique(mat[:, j], return_inverse=True)
            if len(found) > 256:
                plain.append(j)
            else:
                coded.append(j)
                codes.append(code.astype(np.uint8)[None])
                values.append(found)
        return cls(coded, np.concatenate(codes), values, plain, mat[:, plain].T.copy(), *(mat[:, k].copy() for k in (-3, -2, -1)))

    def features(self) -> np.ndarray:
        """The feature values, one line per column."""
        x = np.empty((len(self.coded) + len(self.plain), len(self.y)))
        for j, code, found in zip(self.coded, self.codes, self.values):
            np.take(found, code, out=x[j], mode="clip")
        x[self.plain] = self.columns
        return x

    def __len__(self) -> int:
        return len(self.y)

    def runs(self) -> np.ndarray:
        """Where rows of another class or group begin, and the end."""
        new = (self.y[1:] != self.y[:-1]) | (self.g[1:] != self.g[:-1])
        return np.concatenate([[0], np.flatnonzero(new) + 1, [len(self.y)]])


def partial_sums(block: Block, w: np.ndarray, holdout: np.ndarray, losses: bool = True) -> np.ndarray:
    """The flat pass sums of one block of rows under weights w (D×M); all sums but
    the gradients and training class counts are left at 0 unless ``losses``.

    Rows are taken in pieces small enough for the processor's cache.  All rows of a
    piece share their class and group, so what a model may use is decided once for all of them.
    """
    d, m = w.shape
    g1, g0, acc = np.zeros((d, m)), np.zeros((d, m)), dict.fromkeys(_SCALARS, 0.0)
    size = max(256, min(2048, CACHED_VALUES // m))
    bounds, columns = block.runs(), block.features()
    for first, last in zip(bounds[:-1], bounds[1:]):
        y, train = block.y[first], (holdout != int(block.g[first])).astype(float)
        total, slope, ce, sp, hits = 0.0, np.zeros((d, m)), 0.0, 0.0, 0.0
        for start in range(first, last, size):
            stop = min(start + size, last)
            x, n = columns[:, start:stop], block.n[start:stop]
            z = x.T @ w
            p = np.clip(z, -Z_CLIP, Z_CLIP)
            np.exp(np.negative(p, out=p), out=p)
            p += 1.0
            np.reciprocal(p, out=p)
            total += n.sum()
            if losses:
                ce = ce - sum(part * (n @ np.log(q + LOG_EPS)) for part, q in ((y, p), (1.0 - y, 1.0 - p)) if part)
                sp = sp + n @ (np.logaddexp(0.0, z) - y * z)
                hits = hits + n @ (p >= 0.5)
            p -= y
            if (n != 1.0).any():
                p *= n[:, None]
            slope += x @ p
        # Each row adds to the gradient of its own class only.
        total_of_class = g1 if y == 1.0 else g0
        total_of_class += slope * train
        acc["n1" if y == 1.0 else "n0"] += total * train
        if losses:
            for part, rows in (("t", train), ("v", 1.0 - train)):
                for name, value in (("loss", ce), ("sp", sp), ("tp", y * hits), ("fp", (1.0 - y) * hits), ("fn", y * (total - hits))):
                    acc[f"{name}_{part}"] += value * rows
            acc["nv"] += total * (1.0 - train)
            acc["nv1"] += y * total * (1.0 - train)
    return np.concatenate([g1.ravel(), g0.ravel(), *[np.broadcast_to(acc[k], m) for k in _SCALARS]])


@dataclass
class CountedBlock:
    """The different design rows of a sorted table, with their numbers by class and group."""

    x: np.ndarray       # (features, rows)
    groups: np.ndarray
    ones: np.ndarray    # (rows, groups): rows of class 1
    zeros: np.ndarray   # the same of class 0

    @classmethod
    def of(cls, mat: np.ndarray) -> CountedBlock:
        """From rows of features, class, group and multiplicity, equal features next to each other."""
        x, (y, g, n) = mat[:, :-3], mat[:, -3:].T
        new = np.concatenate([[True], (x[1:] != x[:-1]).any(axis=1)])
        groups, group = np.unique(g, return_inverse=True)
        counts = np.zeros((2, new.sum(), len(groups)))
        np.add.at(counts, ((y == 1.0).astype(int), np.cumsum(new) - 1, group), n)
        return cls(x[new].T.copy(), groups, counts[1], counts[0])

    def __len__(self) -> int:
        return self.x.shape[1]


def counted_sums(block: CountedBlock, w: np.ndarray, holdout: np.ndarray, losses: bool = True) -> np.ndarray:
    """``partial_sums`` of a block of different rows with their numbers."""
    d, m = w.shape
    g1, g0, acc = np.zeros((d, m)), np.zeros((d, m)), {k: np.zeros(m) for k in _SCALARS}
    sharing = [(np.flatnonzero(holdout == h), (block.groups != h).astype(float)) for h in np.unique(holdout)]
    size = max(256, CACHED_VALUES // m)
    for start in range(0, block.x.shape[1], size):
        x, ones, zeros = block.x[:, start:start + size], block.ones[start:start + size], block.zeros[start:start + size]
        z = x.T @ w
        p = 1.0 / (1.0 + np.exp(-np.clip(z, -Z_CLIP, Z_CLIP)))
        if losses:
            log_p, log_q, soft, hit = np.log(p + LOG_EPS), np.log(1.0 - p + LOG_EPS), np.logaddexp(0.0, z), (p >= 0.5).astype(float)
        for models, trains in sharing:  # models with the same holdout use the same rows
            n1, n0 = ones @ trains, zeros @ trains
            g1[:, models] += (x * n1) @ (p[:, models] - 1.0)
            g0[:, models] += (x * n0) @ p[:, models]
            acc["n1"][models] += n1.sum()
            acc["n0"][models] += n0.sum()
            if not losses:
                continue
            v1, v0 = ones @ (1.0 - trains), zeros @ (1.0 - trains)
            for part, a, b in (("t", n1, n0), ("v", v1, v0)):
                hits = a @ hit[:, models]
                acc[f"loss_{part}"][models] -= a @ log_p[:, models] + b @ log_q[:, models]
                acc[f"sp_{part}"][models] += (a + b) @ soft[:, models] - a @ z[:, models]
                acc[f"tp_{part}"][models] += hits
                acc[f"fp_{part}"][models] += b @ hit[:, models]
                acc[f"fn_{part}"][models] += a.sum() - hits
            acc["nv"][models] += v1.sum() + v0.sum()
            acc["nv1"][models] += v1.sum()
    return np.concatenate([g1.ravel(), g0.ravel(), *[acc[k] for k in _SCALARS]])


def _block_fn(features: list[str]):
    """Arrow batches of (features…, y, g, n) → one float64 matrix per batch, as bytes."""
    cols = [*features, "y", "g", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows == 0:
                continue
            mat = np.column_stack([b.column(c).to_numpy(zero_copy_only=False).astype(float) for c in cols])
            yield pa.RecordBatch.from_pydict({"rows": pa.array([b.num_rows], pa.int64()),
                                              "block": pa.array([mat.tobytes()], pa.binary())})

    return run


class GradientData:
    """A compressed design table: feature columns, y, group g, multiplicity n.

    ``rows`` is the compressed DataFrame.  For the gradient passes the same
    rows are also held as an RDD of compact blocks (one per Arrow batch),
    cached and cut from its lineage with a reliable checkpoint when the session
    names a checkpoint folder, so a lost executor costs a re-read of the
    checkpoint rather than a re-scan of the survey.  Each pass maps the blocks
    to partial sums and adds them with ``treeReduce``: the per-step cost is one
    light job over cached blocks, as in MLlib's own iterative solvers.
    """

    def __init__(self, rows: DataFrame, features: list[str], label: str = "y", group: str | None = None,
                 compress: bool = True):
        self.features = list(features)
        g = F.col(group).cast("int") if group else F.lit(0)
        base = rows.select(*[F.col(c).cast("double").alias(c) for c in features],
                           F.col(label).cast("double").alias("y"), g.alias("g"))
        if compress:
            base = base.groupBy(*self.features, "y", "g").agg(F.count(F.lit(1)).cast("double").alias("n"))
            # Equal designs of all classes and groups come to lie next to each other.
            base = base.repartition(rows.sparkSession.sparkContext.defaultParallelism, *self.features).sortWithinPartitions(*self.features)
        else:
            base = base.withColumn("n", F.lit(1.0))
        self.rows = base.persist(StorageLevel.MEMORY_AND_DISK)
        width = len(self.features) + 3
        block, self._sums = (CountedBlock, counted_sums) if compress else (Block, partial_sums)
        blocks = self.rows.mapInArrow(_block_fn(self.features), "rows long, block binary").rdd.map(
            lambda r: block.of(np.frombuffer(r["block"], dtype=np.float64).reshape(r["rows"], width))
        )
        self.blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        if self.blocks.context.getCheckpointDir():
            self.blocks.checkpoint()
        self.n_rows = int(self.blocks.map(len).sum())
        self._views: dict[int, object] = {}
        self.passes = 0

    def _tasks_for(self, m: int):
        """The cached blocks as ceil(rows·models / ROW_MODELS_PER_TASK) tasks, at most the
        cluster's parallelism.  Coalescing a cached RDD is a narrow view, no shuffle: light
        passes run as one or two tasks (less scheduling), heavy ones use every core."""
        sc = self.blocks.context
        k = max(1, min(self.blocks.getNumPartitions(), sc.defaultParallelism,
                       math.ceil(self.n_rows * m / ROW_MODELS_PER_TASK)))
        if k == self.blocks.getNumPartitions():
            return self.blocks
        if k not in self._views:
            self._views[k] = self.blocks.coalesce(k)
        return self._views[k]

    def run(self, w: np.ndarray, holdout: np.ndarray, losses: bool = True) -> PassResult:
        """One pass for weights ``w`` (D×M) and per-model holdout groups (M,); losses
        and confusion counts are computed only when ``losses``."""
        w = np.asarray(w, dtype=float)
        if w.ndim == 1:
            w = w[:, None]
        holdout = np.asarray(holdout, dtype=np.int64)
        d, m = w.shape
        size = 2 * d * m + len(_SCALARS) * m
        blocks, of_block = self._tasks_for(m), self._sums
        sums = blocks.map(lambda b: of_block(b, w, holdout, losses))
        if blocks.getNumPartitions() > TREE_ABOVE:
            total = sums.treeAggregate(np.zeros(size), np.add, np.add, depth=2)
        else:
            total = sums.aggregate(np.zeros(size), np.add, np.add)
        self.passes += 1
        g1 = total[: d * m].reshape(d, m)
        g0 = total[d * m : 2 * d * m].reshape(d, m)
        acc = total[2 * d * m :].reshape(len(_SCALARS), m)
        return PassResult(g1, g0, {k: acc[i] for i, k in enumerate(_SCALARS)})

    def release(self) -> None:
        self.blocks.unpersist()
        self.rows.unpersist()
