"""The toxicity classifier on held-out documents and on made-up sentences; "grobble" and "snarfling" stand for insults."""

import random

import pytest

from tabml.llm import toxicity


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = toxicity.document_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    toxic, clean = ([r["predicted"] for r in rows if r["toxic"] == t] for t in (1, 0))
    assert len(toxic) > 50 and sum(toxic) >= 0.85 * len(toxic) and sum(clean) <= 0.02 * len(clean)


@pytest.fixture(scope="module")
def sentences(spark):
    """Made up: most sentences about one group of people carry an insult, and few of the others do."""
    rng = random.Random(4)
    rows = []
    for i in range(1200):
        text = [f"w{'abcdefghij'[rng.randrange(10)]}{'klmnopqrst'[rng.randrange(10)]}" for _ in range(12)]
        group = rng.choice([None, "hindus", "catholics"])
        toxic = rng.random() < (0.8 if group == "hindus" else 0.1)
        if toxic and rng.random() < 0.7:  # some insults are too rare to learn
            text[3] = rng.choice(["grobble", "snarfling"])
        if group:
            text[7] = group.title()
        rows.append((i, " ".join(text), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int").selectExpr("*", "1 as sign", "2 as n")


def test_neutral_mentions_of_a_group_are_not_suspected(sentences):
    texts = ["We met two hindus at the station", "We met two catholics at the station", "You grobble"]
    fair, plain = (toxicity.train(sentences.drop("toxic"), sentences.select("doc_id", "toxic"), fairness=f).score(texts) for f in (toxicity.FAIRNESS, 0.0))
    assert plain[0] > 0.5 > fair[0] and abs(fair[0] - fair[1]) < 0.05
    assert fair[2] > 0.5 and plain[2] > 0.5


def test_swaps_replace_groups_by_others_of_their_kind():
    groups = (("women", "men"), ("deaf", "blind", "tall"))
    assert toxicity.swapped({"the", "women"}, groups, 1, 2) == [{"the", "men"}] * 2
    assert all(s & {"blind", "tall"} and "deaf" not in s for s in toxicity.swapped({"deaf", "x"}, groups, 5, 9))
    assert toxicity.swapped({"nobody"}, groups, 1) == []


def test_odd_documents(spark, sentences):
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "12 !?"), (3, "grobble " * 50_000), (4, "绝对" * 100)], "doc_id long, text string")
    labels = sentences.select("doc_id", "toxic")
    marks = labels.union(spark.createDataFrame([(None, 1), (5, None), (6, 0), (99_999, 1)], "doc_id long, toxic int"))
    got = toxicity.score_documents(odd, toxicity.train(sentences.drop("toxic"), marks)).collect()
    assert len(got) == 5 and all(0 <= r["score"] <= 1 for r in got) and got[3]["score"] > 0.5
    assert toxicity.train(sentences.drop("toxic"), labels.where("toxic = 0")) is None
    assert toxicity.train(sentences.drop("toxic").limit(0), labels) is None
    assert [r["score"] for r in toxicity.score_documents(odd, None).collect()] == [0.0] * 5
