"""Fill-in-the-middle texts against slicing the token list, and their exact round trip; texts are made up."""

import hashlib
import re

import pytest

from tabml.llm import infill

TEXTS = ["", None, "word", " ", "One two, three!", "Été à la plage 😀 naïve\n\tx", "has <P> inside", "<S", "a<M>", "<<P", ">" * 9, "x" * 5000, "é1a" * 4000]


def sliced(doc_id, text):
    """Form, lengths of prefix and middle, and output, from the list of tokens."""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    first, second = sorted(v % (len(tokens) + 1) for v in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    pre, mid, suf = ("".join(tokens[a:b]) for a, b in ((0, first), (first, second), (second, None)))
    form, out = ("spm", f"<S>{suf}<P>{pre}<M>{mid}") if h[3] % 100 < 20 else ("psm", f"<P>{pre}<S>{suf}<M>{mid}")
    return len(tokens), form, len(pre), len(mid), out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(40 * len(TEXTS))] + [(None, "No id here"), (3, "same id")]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n", "'f' as form", "2 as _back").repartition(3)


def test_arrangement_matches_slicing(docs):
    given = {(r["doc_id"], r["text"] or "") for r in docs.collect()}
    out = infill.fill_in_middle(docs)
    got = {(r["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["text"]) for r in out.collect()}
    assert got == {(i, *sliced(i, t)) for i, t in given}
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    assert all(r["output_sha256"] == hashlib.sha256(r["text"].encode()).hexdigest() for r in out.collect())


def test_documents_are_restored_from_what_was_written(docs):
    back = infill.restored(infill.fill_in_middle(docs)).collect()
    assert sorted((r["doc_id"] or -1, r["text"]) for r in back) == sorted((r["doc_id"] or -1, r["text"] or "") for r in docs.collect())
    assert all(r["restored_sha256"] == hashlib.sha256(r["text"].encode()).hexdigest() for r in back)


def test_no_documents(docs):
    assert infill.restored(infill.fill_in_middle(docs.limit(0))).count() == 0
