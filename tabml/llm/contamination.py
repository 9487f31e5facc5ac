"""Finding benchmark items inside documents by MinHash containment search.

An item's signature holds its shingles of smallest hash, one for each of several
hash functions.  A shingle drawn this way lies in a document with a probability
equal to the share of the item's shingles that the document contains, however long
the document is; so a document that contains 80 % of an item misses all of ``k``
signature shingles with probability 0.2^k.  Items are partitioned by size: each class
has its own signature length, and only documents long enough to hold the class's
smallest item at the wanted containment are searched for it.  Candidates are
then verified by their exact shingle containment.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import row_key, settle, table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# A signature of at most this many rows is sent to every task (some 20 MB); a larger one is joined by shuffle.
BROADCAST_ROWS = 500_000


def word_list(text: Column) -> Column:
    """The lower-cased runs of letters and digits of a text, in order."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The distinct hashed sequences of so many words; NULL for a text with fewer."""
    found = word_list(text)
    # The word list is bound as a lambda variable, so it is split once and not for every sequence.
    return F.get(F.transform(F.array(found), lambda w: F.when(F.size(w) >= words, F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.size(w) - words),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(words)]))))), F.lit(0))


def item_signatures(items: DataFrame, containment: float) -> DataFrame:
    """(shingle, item_id, least): each item's MinHash shingles, and the size a document must have to contain it."""
    size = F.size("shingles")
    sized = items.withColumn("size_class", F.floor(F.log2(size)).cast("int"))
    # Small items need fewer hash functions to be covered; large ones get more, to tell them from chance hits.
    hashes = F.least(F.lit(8) + 2 * F.col("size_class"), F.lit(32))
    least = F.pow(F.lit(2.0), F.col("size_class")) * containment
    return sized.select("item_id", least.alias("least"), "shingles", F.explode(F.sequence(F.lit(1), hashes)).alias("seed")).select(
        F.array_min(F.transform("shingles", lambda s: F.struct(F.xxhash64(s, F.col("seed")).alias("h"), s.alias("s")))).getField("s").alias("shingle"),
        "item_id", "least").distinct()


def _matches(docs: DataFrame, benchmark: DataFrame, words: int, containment: float) -> DataFrame:
    """(doc_id, item_id, containment) for items and documents of at least ``words`` words."""
    items = settle(benchmark.select("item_id", shingles(F.col("text"), words).alias("shingles")).where("shingles is not null").distinct())
    signatures = settle(item_signatures(items, containment))
    if signatures.count() <= BROADCAST_ROWS:
        signatures = F.broadcast(signatures)
    hashed = docs.select("doc_id", shingles(F.col("text"), words).alias("s"))
    found = hashed.select("doc_id", F.size("s").alias("n"), F.explode("s").alias("shingle")).join(signatures, "shingle")
    candidates = settle(found.where("n >= least").select("doc_id", "item_id").distinct())
    pairs = docs.join(candidates, "doc_id").select("doc_id", "item_id", shingles(F.col("text"), words).alias("s"))
    share = F.size(F.array_intersect("shingles", "s")) / F.size("shingles")
    return pairs.join(items, "item_id").select("doc_id", "item_id", share.alias("containment")).where(
        F.col("containment") >= containment).distinct()


def contaminated(docs: DataFrame, benchmark: DataFrame, words: int = SHINGLE_WORDS,
                 containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, containment): the documents that hold at least ``containment`` of an item's shingles.

    An item of fewer than ``words`` words is one shingle as long as itself, so a document must hold all of it in a row.
    Items without words, NULL texts and NULL ids match nothing.  Repeated items are reported under each of their ids.
    """
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    size = F.size(word_list(F.col("text")))
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text", size.alias("size")).where("size > 0")
    short = [r["size"] for r in items.where(F.col("size") < words).select("size").distinct().orderBy("size").collect()]
    found = _matches(texts, items.where(F.col("size") >= words), words, containment)
    for length in short:
        found = found.union(_matches(texts, items.where(F.col("size") == length), length, containment))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; all columns stay as they are.

    Rows are told apart by id and text: a missing id protects no text, and a row that shares an id with a bad one stays.
    Benchmark items without an id count too.
    """
    items = benchmark.select(F.xxhash64("text").alias("item_id"), "text")
    found = contaminated(docs.select(row_key().alias("doc_id"), "text"), items)
    bad = settle(found.select(F.col("doc_id").alias("_key")).distinct())
    return docs.join(bad, row_key() == bad["_key"], "left_anti")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the exact containment."""
    return contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
