"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's bytes forwards and backwards and labels every byte with a
probability for each language; a document's probabilities are the mean over all its bytes.
Texts are read in stretches that overlap, so that a byte has others on both sides of it,
whether or not the language puts spaces between words.  The network is trained by
backpropagation through time on stretches of a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import draw, table

HIDDEN = 8
SAMPLE_DOCS = 4000
SAMPLE_STRETCHES = 100_000  # stretches of these documents that the network learns from
LEARNED_LENGTH = 32  # bytes of such a stretch
STEPS = 500
BATCH = 256
LABELLED, CONTEXT = 96, 8  # bytes labelled at a time, and read before and after them
GROUP_BYTES = 1 << 22  # texts are joined up to about this size, then read
UNKNOWN = "und"
_SPACED = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def letters(text: str | None) -> bytes:
    """The text in lower case with one space for each run of ASCII signs other than letters, and one at either
    end; empty for NULL and for a text without a letter of any script."""
    if not text or not any(map(str.isalpha, text)):
        return b""
    return b" %b " % b" ".join(text.lower().encode("utf-8", "replace").translate(_SPACED).split())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteGRU:
    """Two gated recurrent layers over bytes, one per direction, and a softmax over both at every byte."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        self.p = {"out": rng.normal(0, 0.1, (2 * hidden, len(languages))), "bias": np.zeros(len(languages))}
        for d in "fb":  # columns: update gate, reset gate, candidate
            self.p[d + "in"] = rng.normal(0, 0.3, (256, 3 * hidden))
            self.p[d + "rec"] = rng.normal(0, hidden ** -0.5, (hidden, 3 * hidden))
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _read(self, x: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
        """Hidden states (time, word, hidden) of one direction over bytes ``x`` (time, word)."""
        h, n = np.zeros((x.shape[1], self.hidden), np.float32), self.hidden
        states = np.empty((*x.shape, n), np.float32)
        w_in, w_rec = self.p[d + "in"], self.p[d + "rec"]
        for t in range(len(x)) if d == "f" else range(len(x) - 1, -1, -1):
            a = w_in.take(x[t], 0)
            gates = _sigmoid(a[:, :2 * n] + h @ w_rec[:, :2 * n])
            z, r = gates[:, :n], gates[:, n:]
            c = np.tanh(a[:, 2 * n:] + (r * h) @ w_rec[:, 2 * n:])
            if keep is not None:
                keep.append((t, h, z, r, c))
            h = h + z * (c - h)
            states[t] = h
        return states

    def _softmax(self, f: np.ndarray, b: np.ndarray) -> np.ndarray:
        # With languages on the first axis, maxima and sums run over long rows.
        n = self.hidden
        s = self.p["out"][:n].T @ f.reshape(-1, n).T + self.p["out"][n:].T @ b.reshape(-1, n).T + self.p["bias"][:, None]
        s = np.exp(s - s.max(0))
        s /= s.sum(0)
        return np.moveaxis(s.reshape(-1, *f.shape[:-1]), 0, -1)

    def byte_labels(self, x: np.ndarray, context: int = 0) -> np.ndarray:
        """Probabilities (time, text, language) at every byte of equally long sequences ``x`` (time, text) but the
        first and last ``context`` ones."""
        inner = slice(context, len(x) - context)
        return self._softmax(self._read(x, "f")[inner], self._read(x, "b")[inner])

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all bytes, and its gradients by backpropagation through time."""
        kept: dict[str, list] = {"f": [], "b": []}
        states = {d: self._read(x, d, kept[d]) for d in "fb"}
        prob, n = self._softmax(states["f"], states["b"]), self.hidden
        rows = np.arange(len(y))
        loss = float(-np.log(prob[:, rows, y] + 1e-12).mean())
        prob[:, rows, y] -= 1
        err = prob / x.size
        both = np.concatenate([states["f"], states["b"]], -1).reshape(-1, 2 * n)
        grad = {"out": both.T @ err.reshape(-1, err.shape[-1]), "bias": err.sum((0, 1))}
        for d, at in (("f", 0), ("b", n)):
            down = err @ self.p["out"][at:at + n].T
            w = self.p[d + "rec"]
            g_rec, g_h, inputs = np.zeros_like(w), np.zeros_like(down[0]), np.empty((*x.shape, 3 * n), np.float32)
            for t, h, z, r, c in reversed(kept[d]):
                g = g_h + down[t]
                g_c = g * z * (1 - c * c)
                g_rh = g_c @ w[:, 2 * n:].T
                g_gates = np.concatenate([g * (c - h) * z * (1 - z), g_rh * h * r * (1 - r)], 1)
                g_rec[:, 2 * n:] += (r * h).T @ g_c
                g_rec[:, :2 * n] += h.T @ g_gates
                inputs[t, :, :2 * n], inputs[t, :, 2 * n:] = g_gates, g_c
                g_h = g * (1 - z) + g_rh * r + g_gates @ w[:, :2 * n].T
            order = np.argsort(x, None, kind="stable")
            used, start = np.unique(x.ravel()[order], return_index=True)
            g_in = np.zeros_like(self.p[d + "in"])
            g_in[used] = np.add.reduceat(inputs.reshape(-1, 3 * n)[order], start)
            grad[d + "in"], grad[d + "rec"] = g_in, g_rec
        return loss, grad

    def fit(self, x: np.ndarray, y: np.ndarray, weights: np.ndarray, steps: int = STEPS, seed: int = 1) -> float:
        """Adam over batches of the byte sequences ``x`` (text, time), drawn by weight; returns the last losses' mean."""
        rng = np.random.default_rng(seed)
        upto = np.cumsum(weights) / weights.sum()
        first, second, losses = {}, {}, []
        for step in range(1, steps + 1):
            pick = np.minimum(np.searchsorted(upto, rng.random(BATCH)), len(y) - 1)
            loss, grad = self.gradients(x[pick].T, y[pick])
            losses.append(loss)
            rate = 0.02 * (1 - step / (steps + 1))
            for k, g in grad.items():
                first[k] = 0.9 * first.get(k, 0) + 0.1 * g
                second[k] = 0.99 * second.get(k, 0) + 0.01 * g * g
                self.p[k] -= (rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return float(np.mean(losses[-50:])) if losses else 0.0

    def _label_group(self, raw: list[bytes]) -> np.ndarray:
        """Probabilities summed over the bytes of each text (text, language)."""
        sizes = np.array([len(r) for r in raw])
        count = -(-sizes // LABELLED)
        spaces = b" " * (LABELLED + CONTEXT)
        joined = np.frombuffer(b"".join(b"%b%b%b" % (spaces[:CONTEXT], r, spaces[:CONTEXT + -len(r) % LABELLED]) for r in raw), np.uint8)
        owner = np.repeat(np.arange(len(raw)), count)
        place = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * LABELLED
        start = np.repeat(np.cumsum(count * LABELLED + 2 * CONTEXT) - count * LABELLED - 2 * CONTEXT, count) + place
        summed = np.zeros((len(raw), len(self.languages)))
        for at in range(0, len(owner), 2048):
            part = slice(at, at + 2048)
            prob = self.byte_labels(joined[start[part] + np.arange(LABELLED + 2 * CONTEXT)[:, None]], CONTEXT)
            inside = (np.arange(LABELLED)[:, None] < sizes[owner[part]] - place[part]).astype(np.float32)
            np.add.at(summed, owner[part], np.stack([np.einsum("tn,tn->n", prob[..., k], inside) for k in range(prob.shape[-1])], 1))
        return summed

    def label_documents(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Mean probabilities over all bytes of each text (document, language), and whether it has a letter."""
        out, known = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), bool)
        group: list[bytes] = []
        members: list[int] = []
        held = 0
        for i, text in enumerate(texts):
            if raw := letters(text):
                group.append(raw)
                members.append(i)
                held += len(raw)
            if group and (held > GROUP_BYTES or i == len(texts) - 1):
                out[members] = self._label_group(group) / np.array([[len(r)] for r in group])
                known[members] = True
                group, members, held = [], [], 0
        return out, known


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text cut into stretches, once as it is and once without its spaces, so that these aren't relied on."""
    for b in batches:
        for lang, text in zip(b.column(0).to_pylist(), b.column(1)):
            raw = letters(text.as_py())
            found = [r[i:i + LEARNED_LENGTH].ljust(LEARNED_LENGTH) for r in (raw, raw.replace(b" ", b"")) for i in range(0, len(r), LEARNED_LENGTH)]
            yield pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(found, pa.binary())], ["lang", "bytes"])


def train(labelled: DataFrame, sample: int = SAMPLE_DOCS, most: int = SAMPLE_STRETCHES, steps: int = STEPS) -> ByteGRU | None:
    """Fit a network to at most ``sample`` rows of (doc_id, text, lang), chosen by a hash; None without labelled text.

    Their whole texts are cut into stretches in tasks; ``most`` of these, chosen by a hash, are learned.
    """
    known = labelled.where("lang is not null and text is not null and doc_id is not null")
    ids = draw(known.select("doc_id"), "doc_id", sample)
    seen = known.join(F.broadcast(ids.distinct()), "doc_id").select("lang", "text").mapInArrow(
        _stretches, "lang string, bytes binary").orderBy(F.xxhash64("bytes"), "bytes", "lang").limit(most).toArrow()
    if not seen.num_rows:
        return None
    languages, labels, counts = np.unique(seen["lang"].to_pylist(), return_inverse=True, return_counts=True)
    net = ByteGRU(languages.tolist())
    x = np.frombuffer(b"".join(seen["bytes"].to_pylist()), np.uint8).reshape(-1, LEARNED_LENGTH)
    net.fit(x, labels, 1 / counts[labels], steps)  # languages weigh alike
    return net


def identify(docs: DataFrame, net: ByteGRU | None) -> DataFrame:
    """(doc_id, lang_pred, score) of whole texts; "und" with score 0 for a NULL text or one without a letter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            names, scores = [], []
            for start in range(0, b.num_rows, 2000):
                part = b.slice(start, 2000)
                prob, known = net.label_documents(part.column(1).to_pylist()) if net else (
                    np.zeros((part.num_rows, 1)), np.zeros(part.num_rows, bool))
                best = prob.argmax(1)
                names += [net.languages[k] if ok else UNKNOWN for k, ok in zip(best, known)]
                scores.append(np.clip(prob.max(1), 0, 1))
            yield pa.record_batch([b.column(0), pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                                  ["doc_id", "lang_pred", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four documents; the fourth is held out."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    net = train(docs.where(~held_out))
    return identify(docs, net).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
