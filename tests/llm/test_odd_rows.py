"""Missing values, repeated rows and clashing column names in every filter of documents; rows are made up for the test."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabml.llm import contamination, mixing, quality, repeats, simhash

CLASHING = ("row", "doc", "cut", "starts", "id", "_id", "_position", "bits", "component_id", "shingle", "item_id", "number", "block", "_quality", "n", "s")
PASSAGE = " ".join(f"p{i}" for i in range(40))


@pytest.fixture(scope="module")
def odd(spark):
    plain = " ".join(f"q{i}" for i in range(40))
    rows = [(1, plain, "en", "a"), (1, plain, "en", "a"), (2, f"{PASSAGE} two", None, None), (3, f"three {PASSAGE}", "en", "a"),
            (None, f"none {PASSAGE}", "en", "b"), (4, None, None, None), (5, "", "en", ""), (6, "é " * 3000, "fr", "b"), (7, "w", "en", "a"), (7, f"{PASSAGE} other", "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return docs.selectExpr("*", *[f"'{c}' as `{c}`" for c in CLASHING]).repartition(3)


def kept(df):
    return Counter(r["doc_id"] for r in df.collect())


def test_filters_keep_columns_and_rows(spark, odd):
    bench = spark.createDataFrame([(1, PASSAGE), (1, PASSAGE), (None, PASSAGE), (2, None), (3, "")], "item_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (5, 0), (6, None), (99, 0)], "doc_id long, quality int")
    clean = contamination.drop_contaminated(odd, bench)
    assert kept(clean) == {1: 2, 4: 1, 5: 1, 6: 1, 7: 1}  # of the two rows with id 7, the one that holds the item goes
    assert kept(simhash.drop_near_duplicates(odd))[1] == 1
    for out in (clean, simhash.drop_near_duplicates(odd), quality.drop_low_quality(odd, labels), repeats.remove_repeats(odd)):
        assert out.columns == odd.columns
        assert all(r[c] == c for r in out.collect() for c in CLASHING)


def test_repeats_tell_rows_of_one_id_apart(odd):
    texts = {(r["doc_id"], r["text"]) for r in repeats.remove_repeats(odd).collect()}
    assert texts == {(2, "two"), (3, "three"), (None, "none"), (4, None), (5, ""), (7, "w"), (7, "other")}


def test_a_document_that_occurs_twice_is_kept_once(spark):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcd"]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[1]), (3, texts[2]), (2, texts[2]), (None, texts[2]), (2, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = repeats.remove_repeats(simhash.drop_near_duplicates(docs)).collect()
    assert Counter(map(tuple, left)) == Counter([(1, texts[0]), (None, texts[1]), (2, texts[2]), (2, texts[3])])


def test_every_document_is_in_the_mix(odd):
    out = mixing.mixed_documents(odd)
    assert kept(out) == kept(odd)
    rows = out.collect()
    assert all(r["position"] is not None and r["_position"] == "_position" for r in rows)
    assert len({r["position"] for r in rows}) == len(rows) - 1  # only the repeated row shares its place
    again = mixing.mixed_documents(odd.withColumn("position", F.lit("front")))
    assert all(r["position"] == "front" and r["mix_position"] is not None for r in again.collect())


def test_filtering_matches_a_comparison_of_all_items_with_all_documents(spark):
    # Made-up texts; some documents hold a whole item, most of one, or too little of it.
    rng = random.Random(8)
    items = [[f"v{rng.randrange(60)}" for _ in range(n)] for n in (1, 2, 3, 4, 5, 6, 9, 20, 20, 70)]
    items[0] = ["unique"]
    docs = []
    for i in range(150):
        words, item = [f"v{rng.randrange(60)}" for _ in range(rng.randrange(0, 120))], rng.choice(items)
        at, cut = rng.randrange(len(words) + 1), rng.choice([0, 0, len(item) // 10, len(item) // 2])
        docs.append((rng.choice([i, i, None, 5]), " ".join(words[:at] + (item[cut:] if i % 2 else []) + words[at:])))
    docs += [docs[3], (200, None), (201, "")]

    def shingles(words, n):
        return {tuple(words[k:k + n]) for k in range(len(words) - n + 1)}

    def clean(text):
        words = (text or "").split()
        return all(len(shingles(i, n) & shingles(words, n)) < 0.8 * len(shingles(i, n)) for i in items for n in [min(5, len(i))])

    bench = spark.createDataFrame([(None if k == 4 else k, " ".join(i).upper()) for k, i in enumerate(items)], "item_id long, text string")
    out = contamination.drop_contaminated(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), bench)
    want = Counter(d for d in docs if clean(d[1]))
    assert Counter(map(tuple, out.collect())) == want and 20 < want.total() < 130
