"""Fill-in-the-middle training texts, made with piece tables.

A document is a list of pieces: descriptors of stretches of two buffers that never change, its text
and the sentinels.  Cutting a document splits descriptors and arranging it permutes them, so no
text is copied before the result is written, and digests read the pieces one after the other.  The inverse
permutation rebuilds the document from what was written.

Where a document is cut, and how it is arranged, follows from a hash of its id alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED = 1
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
# For each form, which of prefix (0), middle (1) and suffix (2) follow one another.
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
_SENTINELS = PREFIX + MIDDLE + SUFFIX  # in the order of the parts they open
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


@dataclass(frozen=True)
class PieceTable:
    """A text as pieces (buffer, start, end) of immutable buffers; buffer 0 is the text, buffer 1 the sentinels."""

    buffers: tuple[memoryview, memoryview]
    pieces: tuple[tuple[int, int, int], ...]

    @classmethod
    def of(cls, text: bytes) -> PieceTable:
        return cls((memoryview(text), memoryview(_SENTINELS)), ((0, 0, len(text)),))

    def cut(self, offset: int) -> PieceTable:
        """The same text with a boundary between pieces at ``offset``; one at an end of a piece makes an empty piece."""
        out, at = [], 0
        for i, (buffer, start, end) in enumerate(self.pieces):
            if offset <= at + end - start:
                out += [(buffer, start, start + offset - at), (buffer, start + offset - at, end), *self.pieces[i + 1:]]
                return replace(self, pieces=tuple(out))
            out.append((buffer, start, end))
            at += end - start
        raise ValueError("the text ends before the offset")

    def arrange(self, order: tuple[int, ...]) -> PieceTable:
        return replace(self, pieces=tuple(self.pieces[i] for i in order))

    def marked(self, order: tuple[int, ...]) -> PieceTable:
        """A sentinel before each piece, that of the part it was: ``order`` names the parts of the pieces."""
        out = [p for part, piece in zip(order, self.pieces) for p in ((1, 3 * part, 3 * part + 3), piece)]
        return replace(self, pieces=tuple(out))

    def text(self) -> bytes:
        return b"".join(self.buffers[b][start:end] for b, start, end in self.pieces)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for b, start, end in self.pieces:
            digest.update(self.buffers[b][start:end])
        return digest.hexdigest()


def unit_starts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the units of a UTF-8 text start, in bytes and in characters, its end included.

    A unit is a run of ASCII letters or any other single character.
    """
    raw = np.frombuffer(text, np.uint8)
    opens = (raw & 0xC0) != 0x80
    letter = _LETTER[raw]
    inside = letter.copy()
    inside[:1] = False
    inside[1:] &= letter[:-1]
    at = np.flatnonzero(opens & ~inside)
    return np.append(at, len(raw)), np.append(np.cumsum(opens)[at] - 1, opens.sum())


def plan(doc_id: int | None, n: int, seed: int = SEED) -> tuple[str, int, int]:
    """The form a document of ``n`` units takes, and after how many units its prefix and its middle end."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    form = "plain" if h[2] % 100 >= 100 - PLAIN_PERCENT else "spm" if h[3] % 100 < SUFFIX_FIRST_PERCENT else "psm"
    return form, *sorted((h[0] % (n + 1), h[1] % (n + 1)))


def rearrange(doc_id: int | None, text: bytes, seed: int = SEED) -> tuple[int, str, int | None, int | None, PieceTable]:
    """A document's units, form, characters of prefix and middle, and its pieces in the order to write."""
    whole = PieceTable.of(text)
    at, chars = unit_starts(text)
    n = len(at) - 1
    form, first, second = plan(doc_id, n, seed)
    if form == "plain" or not text or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, whole
    order = FORMS[form]
    cut = whole.cut(int(at[first])).cut(int(at[second]))
    return n, form, int(chars[first]), int(chars[second] - chars[first]), cut.arrange(order).marked(order)


def restore(form: str, written: bytes) -> PieceTable:
    """The document that was written in this form, as pieces of what was written."""
    whole = PieceTable.of(written)
    if form == "plain":
        return whole
    order, bounds = FORMS[form], []
    for part in order:
        sentinel = _SENTINELS[3 * part:3 * part + 3]
        bounds.append(written.index(sentinel, bounds[-1] + 3 if bounds else 0))
    ends = [*bounds[1:], len(written)]
    parts = replace(whole, pieces=tuple((0, start + 3, end) for start, end in zip(bounds, ends)))
    return parts.arrange(tuple(order.index(part) for part in range(3)))


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, text, output_sha256) for every row: the text as a model is to read it.

    A NULL text counts as empty.  Empty texts and texts that contain a sentinel stay as they are ("plain").  Rows with the same
    id are cut by the same draws; all rows without an id are too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1)):
                *head, pieces = rearrange(doc_id, text.as_py() or b"", seed)
                rows.append((*head, pieces.text(), pieces.sha256()))
            n, form, prefix, middle, out, digest = zip(*rows) if rows else [()] * 6
            yield pa.record_batch([b.column(0), pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                                   pa.array(middle, pa.int64()), pa.array(out, pa.binary()), pa.array(digest, pa.string())],
                                  ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text", "output_sha256"])

    cut = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, text binary, output_sha256 string")
    return cut.withColumn("text", F.col("text").cast("string"))


def restored(rows: DataFrame) -> DataFrame:
    """``rows`` of (form, text) as written by ``fill_in_middle``, with the documents' own texts again and their ``restored_sha256``."""
    @F.pandas_udf("text binary, restored_sha256 string")
    def back(form: pd.Series, text: pd.Series) -> pd.DataFrame:
        pieces = [restore(f, t) for f, t in zip(form, text)]
        return pd.DataFrame({"text": [p.text() for p in pieces], "restored_sha256": [p.sha256() for p in pieces]})

    others = [c for c in rows.columns if c != "text"]
    return rows.withColumn("_back", back("form", F.col("text").cast("binary"))).select(
        *others, F.col("_back.text").cast("string").alias("text"), "_back.restored_sha256")


def infill_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut and arranged, with digests of what is written and of what it is restored to."""
    return restored(fill_in_middle(table(spark, data_dir, "documents"))).drop("text")
