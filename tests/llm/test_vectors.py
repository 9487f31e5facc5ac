"""Near-duplicate vectors against all cosines, on made-up vectors."""

import numpy as np
from pyspark.sql import types as T

from tabml.llm import vectors


def test_links_match_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 40)  # so that the large group is split
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 32))
    near = base[:1] + rng.normal(size=(90, 32)) * 0.08
    x = np.concatenate([base, near, base[5:9], base[20:40] + rng.normal(size=(20, 32)) * 0.05]).astype(np.float32)
    label = np.concatenate([np.arange(300) % 2, np.zeros(90), np.arange(5, 9) % 2, np.arange(20, 40) % 2]).astype(int)
    rows = [(i, [float(v) for v in r], int(g)) for i, (r, g) in enumerate(zip(x, label))]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, rows[5][1], None), (904, [None] * 32, 1), (905, [1.0], 1)]
    schema = T.StructType([T.StructField("vec_id", T.LongType()), T.StructField("embedding", T.ArrayType(T.FloatType())), T.StructField("label", T.IntegerType())])
    got = {r["vec_id"]: r for r in vectors.link_vectors(spark.createDataFrame(rows + odd, schema)).collect()}
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = (u @ u.T >= 0.98) & (label[:, None] == label[None])
    np.fill_diagonal(links, False)
    found = np.array([got[i]["n_links"] for i in range(len(x))])
    assert (found <= links.sum(1)).all() and found.sum() >= 0.97 * links.sum() > 0
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i in range(900, 906))
    assert got[305]["component_id"] == 0 or not links[305].any()


def test_vectors_of_every_length_are_linked(spark):
    rng = np.random.default_rng(4)
    rows = []
    for length, n in ((16, 30), (8, 10)):
        rows += [(len(rows) + i, [float(v) for v in rng.normal(size=length)], 1) for i in range(n)]
    rows += [(100, rows[3][1], 1), (101, rows[33][1], 1), (102, [2 * v for v in rows[34][1]], 1), (103, [1.0], 1)]
    got = {r["vec_id"]: r for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == len(rows)
    assert [(got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) for i in (100, 101, 102, 103)] == [
        (1, 3, False), (1, 33, False), (1, 34, False), (0, 103, True)]
