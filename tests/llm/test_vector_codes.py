"""Vector codes against the same rule in Python integers, on made-up vectors."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from tabml.llm import vector_codes

KINDS = "vec_id long, embedding array<double>, label int"


def brute_force(rows, entries):
    """The rule for vectors of one length, without NumPy: {vec_id: (code, error)} and the codebooks' components."""
    rows = sorted(r for r in rows if r[1] is not None and all(v is not None and np.isfinite(v) for v in r[1]))
    whole = {i: [int(np.floor(1024 * v)) for v in x] for i, x, _ in rows}
    width = len(rows[0][1]) // 4
    parts = {i: [x[k * width:(k + 1) * width] for k in range(4)] for i, x in whole.items()}
    books = [[parts[i][k] for i in sorted(parts)[:entries]] for k in range(4)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), j) for j, entry in enumerate(book))

    for _ in range(4):
        for k, book in enumerate(books):
            members = defaultdict(list)
            for p in parts.values():
                members[nearest(p[k], book)[1]].append(p[k])
            books[k] = [[sum(c) // len(members[j]) for c in zip(*members[j])] if j in members else e for j, e in enumerate(book)]
    found = {i: [nearest(p[k], books[k]) for k in range(4)] for i, p in parts.items()}
    return ({i: ("".join(f"{j:02x}" for _, j in f), sum(e for e, _ in f)) for i, f in found.items()},
            ",".join(str(v) for book in books for entry in book for v in entry))


@pytest.mark.parametrize("scale", [1.0, 3000.0])  # the large components need several limbs
def test_codes_match_integer_arithmetic(spark, scale):
    rng = np.random.default_rng(7)
    x = np.round(rng.normal(size=(700, 8)) * scale, 2)
    x[600:650] = x[3]  # a group of copies
    rows = [(int(i), v.tolist(), [None, 1, 2][int(i) % 3]) for i, v in zip(rng.permutation(700) * 3, x)]
    odd = [(1, None, 1), (4, [float("nan")] * 8, 1), (7, [None] * 8, None), (10, [float("inf")] + [0.0] * 7, 1)]
    want, books = brute_force(rows, 256)
    by_label = defaultdict(int)
    for i, _, label in rows:
        by_label[label] += want[i][1]
    label_of = {i: label for i, _, label in rows}
    got = vector_codes.compress(spark.createDataFrame(rows + odd, KINDS).selectExpr("*", "1 as code", "2 as salt").repartition(5)).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == want and len(got) == 700
    assert all(r["label_error"] == by_label[label_of[r["vec_id"]]] for r in got)
    assert {r["codebooks_sha256"] for r in got} == {hashlib.sha256(books.encode()).hexdigest()}


def test_dot_products_are_exact_for_large_integers():
    rng = np.random.default_rng(1)
    x, y = rng.integers(-2**28, 2**28, (40, 16)), rng.integers(-2**28, 2**28, (30, 16))
    assert (vector_codes.exact_dots(x, y) == [[sum(int(a) * int(b) for a, b in zip(r, s)) for s in y] for r in x]).all()


def test_odd_vectors(spark):
    # Fewer vectors than entries, other lengths, repeated ids, no label, and components beyond any integer.
    rows = [(1, [0.5] * 4, 1), (1, [0.5] * 4, 1), (2, [0.25] * 5, None), (3, [], None), (4, [1e300, -1e300, 0.0, 0.0], 2), (None, [0.5] * 4, 1)]
    got = vector_codes.compress(spark.createDataFrame(rows, KINDS)).collect()
    assert sorted((r["vec_id"] or 0, r["error"]) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 0), (3, 0), (4, 0)]
    assert vector_codes.compress(spark.createDataFrame([], KINDS)).count() == 0
