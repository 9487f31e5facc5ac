"""Removal of word passages that occur more than once in a corpus: seed and extend.

*Seeds.*  Every window of ``length`` words has one anchor, the eight-word sequence
with the smallest hash in it (winnowing).  Equal windows have equal anchors, so only
occurrences that share an anchor can belong to one repeat.

*Extension.*  Occurrences of an anchor meet in one place, each with the hashes of the
windows that reach from it to the left and to the right.  A match extends as far as
these windows occur again; that takes one pass over the occurrences, not one
comparison per pair, so a passage that a third of all documents share costs no more
than any other text.  Adjoining repeated windows merge into maximal repeats.

Copies of an anchor with the same windows are merged before they are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import key_runs, row_key, settle, table

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
_BASE = 0x9E3779B97F4A7C15
_WORDS_AT_ONCE = 200_000
_SEEDS = "anchor long, row long, start int, n int, known boolean, windows array<long>"
_REPEATS = "row long, start int, n int"


def _sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit polynomial hash of each run of ``n`` words, put together from runs of powers of two."""
    power, size, done, out = words, 1, 0, None
    with np.errstate(over="ignore"):
        while True:
            if n & size:
                part = power[done:done + len(words) - n + 1]
                out = part.copy() if out is None else out * np.uint64(pow(_BASE, size, 1 << 64)) + part
                done += size
            if done == n:
                break
            power = power[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + power[size:]
            size *= 2
        out ^= out >> np.uint64(29)
        out *= np.uint64(0xBF58476D1CE4E5B9)
        return out ^ (out >> np.uint64(32))


def _seeds(docs: list[int], counts: list[int], words: np.ndarray, length: int) -> pa.RecordBatch:
    """The anchors of all windows of ``length`` words, with the hashes of the windows around each."""
    ends = np.cumsum(counts)
    of_doc = np.repeat(np.arange(len(docs)), counts)
    anchor_words = min(ANCHOR_WORDS, length)
    windows, grams = _sequence_hashes(words, length), _sequence_hashes(words, anchor_words)
    at = np.arange(len(windows))
    whole = at + length <= ends[of_doc[:len(windows)]]  # a window lies within one document
    best = np.lib.stride_tricks.sliding_window_view(grams, length - anchor_words + 1).argmin(1) + at
    at, best, windows = at[whole], best[whole], windows[whole]
    new = np.flatnonzero(np.concatenate([[True], (best[1:] != best[:-1]) | (at[1:] != at[:-1] + 1)]))
    size = np.diff(np.append(new, len(at)))
    first, anchors = at[new], grams[best[new]]
    with np.errstate(over="ignore"):
        whole_hash = np.add.reduceat(windows * (2 * (at - np.repeat(first, size)) + 1).astype(np.uint64), new)
    _, rep, inverse, copies = np.unique(
        whole_hash ^ anchors, return_index=True, return_inverse=True, return_counts=True)
    is_rep = rep[inverse] == np.arange(len(new))
    known = copies[inverse] > 1
    doc = np.asarray(docs, np.int64)[of_doc[first]]
    start = (first - (ends - counts)[of_doc[first]]).astype(np.int32)
    with np.errstate(over="ignore"):  # copies need no partner any more: they are spread evenly
        key = np.where(is_rep, anchors, anchors + (np.arange(len(new)).astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))
    kept = np.where(is_rep, size, 0)
    offsets = np.concatenate([[0], np.cumsum(kept)]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(windows[np.repeat(is_rep, size)].view(np.int64)))
    return pa.record_batch(
        [pa.array(key.view(np.int64)), pa.array(doc), pa.array(start), pa.array(size.astype(np.int32)), pa.array(known), lists],
        ["anchor", "row", "start", "n", "known", "windows"])


def _find_seeds(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, counts, hashes, held = [], [], [], 0
        for b in batches:
            for doc, text in zip(b.column(0).to_pylist(), b.column(1).cast(pa.binary())):
                words = text.as_py().split()
                if len(words) < length:
                    continue
                docs.append(doc)
                counts.append(len(words))
                hashes.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
                held += len(words)
                if held >= _WORDS_AT_ONCE:
                    yield _seeds(docs, counts, np.concatenate(hashes), length)
                    docs, counts, hashes, held = [], [], [], 0
        if docs:
            yield _seeds(docs, counts, np.concatenate(hashes), length)

    return run


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From seeds sorted by anchor: the runs of window starts whose words occur again elsewhere.

    Only one entry for each distinct window of the latest anchor is carried on, so
    memory follows the distinct text around an anchor, not its occurrences.
    """
    carried = {k: np.zeros(0, t) for k, t in (
        ("anchor", np.int64), ("window", np.int64), ("doc", np.int64), ("start", np.int64), ("again", bool), ("told", bool))}
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        doc, start, n, known = (rows[c].to_numpy() for c in ("row", "start", "n", "known"))
        alone = pa.compute.list_value_length(rows["windows"]).to_numpy() == 0
        found = [(doc[alone], start[alone].astype(np.int64), n[alone].astype(np.int64))]
        seeds = ~alone
        size = n[seeds]
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        e = {"anchor": np.repeat(rows["anchor"].to_numpy()[seeds], size),
             "window": rows["windows"].combine_chunks().flatten().to_numpy(),
             "doc": np.repeat(doc[seeds], size), "start": np.repeat(start[seeds], size) + within,
             "again": np.repeat(known[seeds], size), "told": np.zeros(size.sum(), bool)}
        e = {k: np.concatenate([carried[k], v]) for k, v in e.items()}
        _, first, inverse, copies = np.unique(e["window"], return_index=True, return_inverse=True, return_counts=True)
        again = ((copies > 1) | (np.bincount(inverse, e["again"], len(first)) > 0))[inverse]
        tell = again & ~e["told"]
        d, s = e["doc"][tell], e["start"][tell]
        if len(d):
            new = np.flatnonzero(np.concatenate([[True], (d[1:] != d[:-1]) | (s[1:] != s[:-1] + 1)]))
            found.append((d[new], s[new], np.diff(np.append(new, len(d)))))
        if len(first):
            keep = first[e["anchor"][first] == e["anchor"][-1]]
            carried = {k: v[keep] for k, v in e.items()} | {"again": again[keep], "told": again[keep]}
        yield pa.record_batch([pa.array(np.concatenate([f[i] for f in found]).astype(t))
                               for i, t in enumerate((np.int64, np.int32, np.int32))], ["row", "start", "n"])


def repeats(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """(row, start, n): runs of ``n`` window starts, from word ``start`` on, whose ``length`` words start elsewhere too.

    ``row`` is the ``row_key`` of the document.  Words are what lies between ASCII white space.  Rows without text have none.
    """
    seeds = docs.where("text is not null").select(row_key().alias("row"), "text").mapInArrow(_find_seeds(length), _SEEDS)
    return seeds.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_extend, _REPEATS)


def _cut(length: int, digest: bool):
    fields = "n_words long, n_removed long, " + ("kept_sha256 string" if digest else "text string")

    @F.pandas_udf(fields)
    def cut(texts: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        out = []
        for text, start, size in zip(texts, starts, sizes):
            raw = (text or "").encode()
            words = raw.split()
            total, removed = len(words), 0
            if start is not None and len(start):
                edge = np.zeros(total + 1, np.int64)
                np.add.at(edge, start, 1)
                np.add.at(edge, np.minimum(start + size + length - 1, total), -1)
                covered = np.cumsum(edge[:-1]) > 0
                removed = int(covered.sum())
                words = [w for w, c in zip(words, covered.tolist()) if not c]
            if digest:
                out.append((total, removed, hashlib.sha256(b" ".join(words)).hexdigest()))
            else:
                out.append((total, removed, b" ".join(words).decode() if removed else text))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept_sha256" if digest else "text"])

    return cut


def _with_cut(docs: DataFrame, length: int, digest: bool) -> DataFrame:
    """(doc, cut): each document as a struct, so that no column of its own can clash, and what ``_cut`` makes of it."""
    by_row = settle(repeats(docs, length).groupBy("row").agg(
        F.collect_list("start").alias("starts"), F.collect_list("n").alias("sizes")))
    joined = docs.select(F.struct("*").alias("doc")).join(by_row.hint("shuffle_hash"), row_key("doc.") == F.col("row"), "left")
    return joined.select("doc", _cut(length, digest)("doc.text", "starts", "sizes").alias("cut"))


def remove_repeats(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """The documents without the passages of ``length`` words or more that occur more than once, first copies included.

    What is left of a changed text is joined by single spaces; unchanged texts and
    all other columns stay as they are.  Documents of which nothing is left are dropped,
    unless they had no words before.  Repeated rows are copies of each other.
    """
    cut = _with_cut(docs, length, digest=False).where("cut.n_removed = 0 or cut.n_removed < cut.n_words")
    return cut.select(*[F.col("cut.text" if c == "text" else f"doc.`{c}`").alias(c) for c in docs.columns])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many of them lie in repeated passages, and the SHA-256 of the rest."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return _with_cut(docs, WINDOW_WORDS, digest=True).select("doc.doc_id", "cut.*")
