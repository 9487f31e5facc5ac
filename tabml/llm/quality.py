"""A quality classifier by co-training of two views of a document.

One classifier sees the text: which bytes it uses, how its words repeat, and how often it has the
words that tell good labelled documents from bad ones.  The other sees the page's metadata: source,
language, length and lines.  Over several rounds each labels the unlabelled documents it is surest of,
for the other to learn from.  A regression on labelled documents that neither has trained on then
calibrates both and combines them into one probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import draw, settle, table

LABELLED_DOCS = 8000
UNLABELLED_DOCS = 8000
TELLING_WORDS = 200
ROUNDS = 4
SURE = 0.98
REJECT_BELOW = 0.5
# Documents whose features are held at once; a batch from Spark has up to 10,000.
AT_ONCE = 500
_SLOTS = 32
_LETTERS = re.compile(r"[^\W\d_]+")


def text_view(text: str | None, telling: list[str]) -> np.ndarray:
    """Shares of each byte value, of words that are repeated in the text or follow themselves, and of each telling word."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    n = max(1, len(words))
    use = np.sqrt(np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / max(1, len(raw)))
    found = Counter(_LETTERS.findall((text or "").lower()))
    shares = np.sqrt(np.array([found[w] for w in telling], float) / max(1, found.total()))
    return np.concatenate([use, [1 - len(set(words)) / n, sum(map(bytes.__eq__, words, words[1:])) / n, np.log1p(len(raw) / n)], shares])


def metadata_view(source: str | None, lang: str | None, text: str | None) -> np.ndarray:
    """Hashed source and language, and the logarithms of length, lines and characters per line."""
    out, size, lines = np.zeros(2 * _SLOTS + 3), len(text or ""), (text or "").count("\n") + 1
    out[crc32(str(source).encode()) % _SLOTS] = out[_SLOTS + crc32(str(lang).encode()) % _SLOTS] = 1
    out[-3:] = np.log1p([size, lines, size / lines])
    return out


def _views(text: pd.Series, source: pd.Series, lang: pd.Series, telling: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Both views of all documents, of ``AT_ONCE`` documents at a time, so that a task needs little memory."""
    for at in range(0, len(text), AT_ONCE):
        t, s, g = (c.iloc[at:at + AT_ONCE] for c in (text, source, lang))
        yield np.stack([text_view(x, telling) for x in t]), np.stack([metadata_view(*r) for r in zip(s, g, t)])


@dataclass
class Logistic:
    """Ridge logistic regression on standardised features, fitted by Newton steps."""

    weights: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, ridge: float = 5.0) -> Logistic:
        mean, scale = x.mean(0), np.maximum(x.std(0), 1e-4)
        z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
        w, penalty = np.zeros(z.shape[1]), np.append(np.full(x.shape[1], ridge), 1e-3)
        for _ in range(15):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            step = np.linalg.solve((z.T * (p * (1 - p) + 1e-6)) @ z + np.diag(penalty), z.T @ (y - p) - penalty * w)
            w += np.clip(step, -5, 5)
            if np.abs(step).max() < 1e-4:
                break
        return cls(w, mean, scale)

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1], -15, 15)


def co_train(views: tuple[np.ndarray, np.ndarray], y: np.ndarray, pool: tuple[np.ndarray, np.ndarray],
             rounds: int = ROUNDS) -> tuple[Logistic, Logistic, Logistic]:
    """The text classifier, the metadata classifier and the regression that combines their logits."""
    held = np.arange(len(y)) % 4 == 3
    sets = [(v[~held], y[~held]) for v in views]
    free, models = np.ones(len(pool[0]), bool), []
    for _ in range(rounds):
        models = [Logistic.fit(*s) for s in sets]
        told = []
        for model, view in zip(models, pool):
            p = 1 / (1 + np.exp(-model.logit(view)))
            told.append((free & ((p >= SURE) | (p <= 1 - SURE)), (p >= 0.5).astype(float)))
        both = told[0][0] & told[1][0] & (told[0][1] != told[1][1])  # views that contradict each other teach nothing
        for learner, teacher in ((0, 1), (1, 0)):
            pick = told[teacher][0] & ~both
            sets[learner] = (np.concatenate([sets[learner][0], pool[learner][pick]]), np.append(sets[learner][1], told[teacher][1][pick]))
        free &= ~(told[0][0] | told[1][0])
    models = [Logistic.fit(*s) for s in sets]
    rest = held if 0 < y[held].sum() < held.sum() else np.ones(len(y), bool)
    return *models, Logistic.fit(np.column_stack([m.logit(v[rest]) for m, v in zip(models, views)]), y[rest], ridge=0.1)


def wanted(labels: DataFrame) -> DataFrame:
    """Labels that call a document good only if it is not toxic either."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality")).alias("quality"))


def telling_words(rows: DataFrame, known: DataFrame, most: int = TELLING_WORDS) -> list[str]:
    """The words whose presence differs most between good and bad labelled documents, by chi-squared."""
    total, good = known.agg(F.count("*"), F.sum("_quality")).first()
    words = rows.join(F.broadcast(known), "doc_id").select(
        "_quality", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    counts = words.where("word != ''").groupBy("word").agg(F.count("*").alias("n"), F.sum("_quality").alias("good")).where("n >= 5")
    surprise = F.pow(F.col("good") - F.col("n") * F.lit((good or 0) / max(1, total)), 2) / (F.col("n") * (1 - F.col("n") / F.lit(total + 1)))
    return [r["word"] for r in counts.orderBy(surprise.desc(), "word").limit(most).collect()]


def train(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED_DOCS, unlabelled: int = UNLABELLED_DOCS):
    """The telling words and the co-trained models, from bounded samples chosen by a hash of the id.

    None if the labels are not of both kinds.
    """
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("_quality"))
    rows = docs.select("doc_id", "text", F.col("source").cast("string"), F.col("lang").cast("string"))
    # Ids are drawn before texts are fetched; both id lists are bounded by the sample sizes.
    known = settle(draw(rows.select("doc_id").distinct().join(marks, "doc_id"), "doc_id", labelled))
    telling = telling_words(rows, known)
    other = draw(rows.select("doc_id").join(marks, "doc_id", "left_anti").where("doc_id is not null"), "doc_id", unlabelled)
    ids = known.unionByName(other.withColumn("_quality", F.lit(None).cast("int"))).distinct()
    seen = F.pandas_udf(lambda t, s, g: pd.Series([x for v in _views(t, s, g, telling) for x in np.concatenate(v, 1).astype(np.float32)], dtype=object),
                        "array<float>")
    got = rows.join(F.broadcast(ids), "doc_id").select("doc_id", "_quality", seen("text", "source", "lang").alias("x")).toArrow().sort_by("doc_id")
    y = got["_quality"].to_numpy().astype(float)
    if not 0 < np.nansum(y) < (~np.isnan(y)).sum():
        return None
    x, is_known, cut = got["x"].combine_chunks().flatten().to_numpy().reshape(len(y), -1), ~np.isnan(y), len(text_view("", telling))
    return telling, co_train((x[is_known, :cut], x[is_known, cut:]), y[is_known], (x[~is_known, :cut], x[~is_known, cut:]))


def quality_score(telling: list[str], models: tuple[Logistic, Logistic, Logistic]):
    """A column function of (text, source, lang): calibrated scores of both views and the combined probability of good quality."""
    @F.pandas_udf("text_score double, metadata_score double, quality double")
    def score(text: pd.Series, source: pd.Series, lang: pd.Series) -> pd.DataFrame:
        logits = np.concatenate([np.empty((0, 2)), *[np.column_stack([m.logit(v) for m, v in zip(models, views)])
                                                     for views in _views(text, source, lang, telling)]])
        alone = 1 / (1 + np.exp(-logits))
        return pd.DataFrame({"text_score": alone[:, 0], "metadata_score": alone[:, 1], "quality": 1 / (1 + np.exp(-models[2].logit(logits)))})

    return score("text", F.col("source").cast("string"), F.col("lang").cast("string"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, reject_below: float = REJECT_BELOW) -> DataFrame:
    """The documents that the classifier does not reject; all columns stay.  Without labels of both kinds all stay."""
    trained = train(docs, labels)
    return docs if trained is None else docs.where(quality_score(*trained)["quality"] >= reject_below)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document and whether it is kept; NULL scores if there are no labels of both kinds."""
    docs = table(spark, data_dir, "documents")
    trained = train(docs, wanted(table(spark, data_dir, "labels")))
    if trained is None:
        scores = [F.lit(None).cast("double").alias(c) for c in ("text_score", "metadata_score", "quality")]
        return docs.select("doc_id", *scores, F.lit(True).alias("kept"))
    return docs.select("doc_id", quality_score(*trained).alias("s")).select("doc_id", "s.*", (F.col("s.quality") >= REJECT_BELOW).alias("kept"))
