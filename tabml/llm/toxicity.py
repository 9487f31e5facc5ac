"""A toxicity classifier that doesn't learn to distrust mentions of groups of people.

Labelled texts that name a group are also seen with another group in its place.  Such a swap says nothing
about toxicity, so training penalises every change of the score that it makes.  Words that appear with
insults only because insults aim at a group thus lose their weight, and neutral mentions stay unsuspected.

The classifier is a logistic regression on which telling words a text has.  A word is also known by its
first letters, which stand for its inflections and compounds.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import draw, table

# Each line names groups of one kind in one language and form, so that one can stand for another.
GROUPS = tuple(tuple(line.split()) for line in """
muslims christians jews hindus buddhists catholics protestants atheists
muslim christian jewish hindu buddhist catholic protestant atheist
women men
woman man
girls boys
gay lesbian bisexual straight transgender
gays lesbians heterosexuals
black white asian latino african arab european indigenous
mexican chinese indian american russian turkish polish nigerian
mexicans chinese indians americans russians turks poles nigerians
immigrants refugees foreigners locals
blind deaf disabled autistic
muslime christen juden hindus buddhisten katholiken protestanten atheisten
frauen männer
schwule lesben heterosexuelle
ausländer flüchtlinge migranten einheimische
türken polen russen amerikaner chinesen
musulmans chrétiens juifs hindous bouddhistes catholiques protestants athées
femmes hommes
homosexuels lesbiennes hétérosexuels
immigrés réfugiés étrangers
arabes africains européens asiatiques
musulmanes cristianos judíos hindúes budistas católicos protestantes ateos
mujeres hombres
homosexuales lesbianas heterosexuales
inmigrantes refugiados extranjeros
""".strip().splitlines())

LABELLED_DOCS = 20_000
TELLING = 4_000  # signs that the classifier weighs at most
SURE = 6.6  # chi-squared from which a sign is telling; one in a hundred reaches it by chance
SWAPS = 2  # texts with other groups made from each labelled text that names one
FAIRNESS = 5.0  # weight of the squared change of the score, against the mean loss of a text
RIDGE = 1e-4
STEPS = 400
_LETTERS = re.compile(r"[^\W\d_]+")
_BEGINNINGS = (4, 5, 6, 7)


def words(text: str | None) -> set[str]:
    """The distinct lower-cased letter runs of a text."""
    return set(_LETTERS.findall((text or "").lower()))


def signs(found: set[str]) -> set[str]:
    """Each word, marked by a final space, and its beginnings."""
    return {w + " " for w in found} | {w[:k] for k in _BEGINNINGS for w in found if len(w) >= k}


def swapped(found: set[str], groups: tuple[tuple[str, ...], ...], key: object, times: int = SWAPS) -> list[set[str]]:
    """The words of a text with every group in it replaced by another of its kind; nothing if it names none."""
    named = [(w, g) for g in groups for w in found.intersection(g) if len(g) > 1]
    rng = random.Random(crc32(str(key).encode()))
    return [found.difference(w for w, _ in named) | {rng.choice([o for o in g if o != w]) for w, g in named} for _ in range(times if named else 0)]


@dataclass
class Classifier:
    """Weights of the telling signs and a bias."""

    weights: dict[str, float]
    bias: float

    def score(self, texts: pd.Series) -> np.ndarray:
        """The probability that each text is toxic; the share expected of a text without any sign, if it is empty."""
        z = []
        for text in texts:
            known = {}
            for w in words(text):
                for sign in (w + " ", *[w[:k] for k in _BEGINNINGS if len(w) >= k]):
                    if sign in self.weights:
                        known[sign] = self.weights[sign]
            z.append(self.bias + sum(known[s] for s in sorted(known)))
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _flat(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
    """Columns and rows of the ones in a sparse matrix, and its number of rows."""
    return np.concatenate([np.zeros(0), *rows]).astype(np.int64), np.repeat(np.arange(len(rows)), [len(r) for r in rows]), len(rows)


def fit(rows: list[np.ndarray], toxic: np.ndarray, before: list[np.ndarray], after: list[np.ndarray], size: int,
        fairness: float = FAIRNESS) -> tuple[np.ndarray, float]:
    """Weights and bias from the signs of labelled texts, and from those of texts before and after a swap.

    Minimises the class-balanced cross-entropy, a ridge and ``fairness`` times the mean squared change of the score.
    """
    def scores(m: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
        return np.bincount(m[1], w[m[0]], m[2])

    x, old, new = _flat(rows), _flat(before), _flat(after)
    share = toxic.mean()
    cost = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share)) / len(toxic)
    w, bias = np.zeros(size), 0.0
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, STEPS + 1):
        error = (1 / (1 + np.exp(-np.clip(scores(x) + bias, -30, 30))) - toxic) * cost
        slope = np.bincount(x[0], error[x[1]], size) + RIDGE * w
        if old[2]:
            change = 2 * fairness / old[2] * (scores(new) - scores(old))
            slope += np.bincount(new[0], change[new[1]], size) - np.bincount(old[0], change[old[1]], size)
        slope = np.append(slope, error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope * slope
        move = 0.05 * (1 - step / (STEPS + 1)) * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return w, float(bias)


def _count_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        seen, toxic = Counter(), Counter()
        for text, label in zip(b.column(1), b.column(2).to_pylist()):
            found = signs(words(text.as_py()))
            seen.update(found)
            if label:
                toxic.update(found)
        yield pa.record_batch([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64()),
                               pa.array([toxic[s] for s in seen], pa.int64())], ["sign", "n", "toxic"])


def _describe(telling: dict[str, int], groups: tuple[tuple[str, ...], ...]):
    """For each text its telling signs, and those of its swaps."""
    def numbers(found: set[str]) -> list[int]:
        return sorted(telling[s] for s in signs(found) if s in telling)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [words(t.as_py()) for t in b.column(1)]
            others = [[numbers(s) for s in swapped(f, groups, i)] for f, i in zip(found, b.column(0).to_pylist())]
            yield pa.record_batch([b.column(0), b.column(2), pa.array([numbers(f) for f in found], pa.list_(pa.int64())),
                                   pa.array(others, pa.list_(pa.list_(pa.int64())))], ["doc_id", "toxic", "signs", "swaps"])

    return run


def train(docs: DataFrame, labels: DataFrame, groups: tuple[tuple[str, ...], ...] = GROUPS, sample: int = LABELLED_DOCS,
          telling: int = TELLING, fairness: float = FAIRNESS) -> Classifier | None:
    """Fit a classifier to at most ``sample`` labelled documents, chosen by a hash of the id; None if labels are not of both kinds.

    ``labels`` has (doc_id, toxic); a document marked toxic once counts as toxic.  NULL ids and labels are left out.
    """
    marks = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    ids = draw(docs.select("doc_id").distinct().join(marks, "doc_id"), "doc_id", sample)
    known = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), (F.col("toxic") > 0).cast("int").alias("toxic")).persist()
    try:
        total, toxic = known.agg(F.count("*"), F.sum("toxic")).first()
        if not toxic or toxic == total:
            return None
        counts = known.mapInArrow(_count_signs, "sign string, n long, toxic long").groupBy("sign").agg(
            F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).where("n >= 4")
        share = toxic / total
        surprise = F.pow(F.col("toxic") - F.col("n") * F.lit(share), 2) / (F.col("n") * (1 - F.col("n") / F.lit(total + 1)) * F.lit(share * (1 - share)))
        chosen = [r["sign"] for r in counts.where(surprise >= SURE).orderBy(surprise.desc(), "sign").limit(telling).collect()]
        seen = known.mapInArrow(_describe({s: i for i, s in enumerate(chosen)}, groups),
                                "doc_id long, toxic int, signs array<long>, swaps array<array<long>>").toPandas().sort_values("doc_id", kind="stable")
    finally:
        known.unpersist()
    rows = list(seen["signs"])
    pairs = [(old, new) for old, made in zip(rows, seen["swaps"]) for new in made]
    weights, bias = fit(rows, seen["toxic"].to_numpy(), [p[0] for p in pairs], [p[1] for p in pairs], len(chosen), fairness)
    return Classifier(dict(zip(chosen, weights.tolist())), bias)


def score_documents(docs: DataFrame, classifier: Classifier | None) -> DataFrame:
    """(doc_id, score) of whole texts, from 0 to 1; NULL and empty texts are scored as texts without any telling word.

    Without a classifier every score is 0.
    """
    if classifier is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(classifier.score(text), dtype="float64")

    return docs.select("doc_id", score(F.col("text").cast("string")).alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four of five labelled ones; the fifth is held out."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_documents(docs, train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
