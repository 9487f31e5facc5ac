"""Corpus operators on small made-up rows, against brute-force versions."""

import hashlib
import random
import re
from collections import Counter

import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from tabml.llm import contamination, html_text, language, mixing, quality, repeats, simhash, threads, urls

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, a shared passage, a benchmark item, repeated words, empty and missing ones."""
    rng = random.Random(5)
    base = [words(rng, rng.choice([3, 30, 60, 200])) for _ in range(40)]
    shared = words(rng, 50)
    out = [" ".join(b) for b in base]
    out += [out[3], out[3].upper(), " ".join(base[5][:10] + shared + base[5][10:]), " ".join(shared + base[6])]
    out += ["was " * 90, "a b", "", None, " \n\t", "x y " * 20, " ".join(words(rng, 30_000, 10**6))]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i == 2 else "en", "s1" if i % 3 else None, None) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_repeated_passages_match_brute_force(docs, texts):
    length, split = 35, {i: (t or "").encode().split() for i, t in texts.items()}
    seen = Counter(tuple(w[k:k + length]) for w in split.values() for k in range(len(w) - length + 1))
    got = {r["doc_id"]: r for r in repeats._with_cut(docs, length, digest=True).select("doc.doc_id", "cut.*").collect()}
    assert got.keys() == texts.keys()
    for i, w in split.items():
        gone = {k + j for k in range(len(w) - length + 1) if seen[tuple(w[k:k + length])] > 1 for j in range(length)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_sha256"]) == (len(w), len(gone), hashlib.sha256(kept).hexdigest())


def test_removing_repeats_keeps_columns_and_other_rows(docs, texts):
    out = {r["doc_id"]: r for r in repeats.remove_repeats(docs.selectExpr("*", "1 as n_words", "2 as start")).collect()}
    assert out[0]["text"] == texts[0] and out[0]["start"] == 2 and out[47]["text"] is None and 44 not in out


def test_simhash_groups_match_brute_force(docs, texts):
    prints = {}
    for i, t in texts.items():
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").encode().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[k:k + 3]), 42) for k in range(max(1, len(w) - 2))] if w else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in texts}
    for _ in texts:
        group = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 2) for i in texts}
    for block in (2000, 2):  # with blocks of two, large shards are split
        got = simhash.near_duplicate_groups(docs, block=block).collect()
        assert {r["doc_id"]: (r["bits"] % (1 << 64), r["component_id"]) for r in got} == {i: (prints[i], group[i]) for i in texts}


def test_benchmark_items_are_found_by_containment(spark, docs, texts):
    long_text = texts[50].split()
    items = [(1, " ".join(long_text[900:940])), (2, "No " + " ".join(long_text[100:160]) + " such"), (3, "other words that no text holds at all"), (4, None), (5, "a b")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in contamination.contaminated(docs, bench).collect()}
    assert got == {(50, 1), (50, 2), (45, 5)}
    kept = contamination.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and kept.count() == len(texts) - 2


def test_mix_keeps_every_source_within_a_block_of_its_share(spark):
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    rows = [(i, None, None, "aaab"[i % 4] if i % 7 else "c", None) for i in range(3000)]
    block = 4
    got = sorted(mixing.mix(spark.createDataFrame(rows, DOCS), weights, block, 10).collect(), key=lambda r: r["position"])
    assert len({r["position"] for r in got}) == len({r["doc_id"] for r in got}) == len(rows)
    left, done = Counter(r["source"] for r in got), Counter()
    for r in got:
        done[r["source"]] += 1
        if (r["position"] + 1) % block == 0:
            assert all(abs(done[s] - w * (r["position"] + 1)) < block for s, w in weights.items())
        if done[r["source"]] == left[r["source"]]:
            break
    assert sum(done.values()) > 500


def test_schedule_keeps_exact_weights_over_many_slots():
    weights = {"large": 1 / 3, "rare": 0.0004} | {f"s{i}": (2 / 3 - 0.0004) / 18 for i in range(18)}
    done = Counter()
    for now, (source, block) in zip(range(1, 60_001), mixing.schedule(dict.fromkeys(weights, 10**6), weights)):
        assert block == done[source]
        done[source] += 1
        assert abs(done[source] - weights[source] * now) < 1
        if now % 97 == 0:
            assert all(abs(done[s] - w * now) < 1 for s, w in weights.items())


def test_main_text_of_pages():
    page = ("<html><head><title>T</title><script>x='</p>'</script></head><body><nav><a href=/>Home</a></nav><div class='ad'>Buy <div>now</div></div>"
            "<article class=\"post\"><h1>A &amp; B</h1><p>One<b>two</b>\n three<br>four<p>Yes.<div id=comments><p>First!</p></div><p>End.</article><footer>f</footer>")
    assert html_text.main_text(page) == "A & B Onetwo three four Yes. End."
    plain = ("<div><a>one</a> <a>two</a></div><h2>Head</h2><p>This is the text of a page that has no article and it is long enough to be sure.</p>"
             "<p>Short.</p><ul><li><a>menu item one</a></li></ul>")
    assert html_text.main_text(plain).endswith("to be sure. Short.") and "menu" not in html_text.main_text(plain)
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p") == ""


def test_main_text_without_help_from_tags_or_stop_words():
    # Made-up pages.
    body = "This is the text of the page and it is long enough to be sure of that."
    teaser = "<article><h2>Read on</h2><p>More of it</p></article>"
    assert html_text.main_text(f"<nav><a href=/>Home</a></nav><div><p>{body}</p></div>{teaser}<footer>f</footer>").startswith(body)
    short = "<nav>Home</nav><div><p>First line.</p><p>Second line.</p></div><ul><li><a href=/>menu</a></li></ul><footer>f</footer>"
    assert html_text.main_text(short) == "First line. Second line."
    chinese = "今天天气很好，我们一起去公园散步，看见许多花，也听见鸟儿在树上唱歌。"
    polish = "Wczoraj wieczorem padał deszcz, dlatego dzieci zostały w domu i czytały książki przy ciepłym piecu."
    for text in (chinese, polish):
        assert html_text.main_text(f"<nav>Home</nav><p>{text}</p>{teaser}<p>{text}</p><footer>f</footer>").count(text) == 2
    tags = "garden roses tulips shovel bucket fence gate path stone grass moss fern ivy"
    footer = "<p><a href=/>about us</a></p>"
    assert html_text.main_text(f"<p>{body}</p><p>{tags}</p>") == f"{body} {tags}"  # in doubt: goes with its neighbour
    assert html_text.main_text(f"<p>{body}</p>{footer}<p>{tags}</p>{footer}") == body


def test_main_text_needs_no_article_tag(spark, small_dir):
    pages = [r["html"] for r in spark.read.parquet(f"{small_dir}/pages.parquet").select("html").collect() if r["html"]]
    same = [html_text.main_text(p) == html_text.main_text(re.sub("(</?)(?:article|main)\\b", r"\1div", p)) for p in pages]
    assert sum("<article" in p for p in pages) > 0.9 * len(pages) and sum(same) >= 0.99 * len(same)


def test_url_rules_and_model(spark):
    given = {1: ("HTTP://A.Example.NET/en/1?x", "a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("https://x.net/a#b", "x.net", "/a", "net/", "block"),
             3: ("http://example.com/de/9", "example.com", "/de/9", "example.com/de/", "block"), 4: ("http://notexample.com", "notexample.com", "", None, "allow"),
             5: (None, "", "", None, "allow"), 6: ("no scheme", "", "", None, "allow")}
    bad = {100 + i: f"http://casino-{w}.example.com/en/{i}" for i, w in enumerate(["win", "top", "win", "best"] * 5)}
    good = {200 + i: f"http://{w}.example.com/en/{i}" for i, w in enumerate(["garden", "library", "museum", "weather"] * 5)}
    rows = [(i, g[0]) for i, g in given.items()] + list((bad | good).items())
    got = {r["page_id"]: r for r in urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert {i: (got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) for i in given} == {i: g[1:] for i, g in given.items()}
    assert all(got[i]["verdict"] == "block" for i in bad) and all(got[i]["verdict"] == "allow" for i in good)


def test_url_model_learns_from_whole_words_of_hosts(spark):
    # Made-up hosts.
    bad = {i: f"http://{w}.example.com/en/{i}" for i, w in enumerate(["poker-win", "top-porn", "phishing-site", "free-poker"] * 5)}
    good = {100 + i: f"http://{w}.example.com/en/{i}" for i, w in enumerate(["downloads-x", "alphabets", "museum", "weather"] * 5)}
    got = urls.filter_urls(spark.createDataFrame(list((bad | good).items()), "page_id long, url string")).collect()
    assert {r["page_id"] for r in got if r["verdict"] == "block"} == set(bad)


def test_url_model_learns_variants_from_labelled_urls(spark):
    # Made-up hosts; none of the bad ones to judge is among the examples, nor is any a listed word.
    def urls_of(names, seed):
        rng = random.Random(seed)
        return [f"http://{rng.choice(['www.', 'm.', ''])}{n}.example.com/{rng.choice(['en', 'de'])}/{rng.randrange(999)}" for n in names.split() for _ in range(3)]

    bad = urls_of("casino-win casinoking best-casino topcasino1 pokerstars-x freepoker pokernow videopoker cheap-pills pillstore buypills24 pillshop", 1)
    good = urls_of("garden library museum weather school hospital recipes travel history science music radio theatre cinema football cycling bakery coffee "
                   "kitchen furniture flowers animals nature mountain river ocean island village market station airport railway insurance bank", 2)
    labelled = spark.createDataFrame([(u, True) for u in bad] + [(u, False) for u in good] + [(bad[0], None), (None, True)], "url string, rejected boolean")
    new_bad = urls_of("megacasino7 casinoroyal mycasinoo pokerking onlinepoker8 getpills pillsdirect casinopoker", 3)
    new_good = urls_of("gardening librarian musical schools hospitals traveller historic scientist cinemas marketing islands stationery", 4)
    pages = spark.createDataFrame(list(enumerate(new_bad + new_good)), "page_id long, url string")
    blocked = {r["page_id"] for r in urls.filter_urls(pages, rules=(), labelled=labelled).collect() if r["verdict"] == "block"}
    caught, lost = sum(i < len(new_bad) for i in blocked) / len(new_bad), sum(i >= len(new_bad) for i in blocked) / len(new_good)
    assert caught >= 0.8 and lost <= 0.05, (caught, lost)


def test_language_of_held_out_texts(spark, small_dir):
    rows = language.document_languages(spark, small_dir).join(spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id")
    held = rows.where("held_out and lang is not null").select("lang", "lang_pred").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in held) >= 0.95 * len(held)
    odd = spark.createDataFrame([(1, None), (2, "12 !?"), (3, "½ ² ①"), (4, ""), (5, "the " * 9), (6, "字")], "doc_id long, text string")
    net = language.ByteGRU(["en", "de"])
    assert [r["lang_pred"] == "und" for r in language.identify(odd, net).orderBy("doc_id").collect()] == [True] * 4 + [False] * 2
    assert language.identify(odd.limit(0), net).count() == 0
    assert language.train(odd.limit(0).selectExpr("*", "'en' lang")) is None


def test_language_of_texts_without_spaces(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("lang is not null and text rlike '[a-z]'")
    net = language.train(docs.where("doc_id % 3 != 0"))
    joined = docs.where("doc_id % 3 = 0").withColumn("text", F.regexp_replace("text", r"\s", ""))
    rows = language.identify(joined, net).join(docs, "doc_id").select("lang", "lang_pred").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows) > 0


def test_stretches_cover_each_byte_once():
    import numpy as np

    net = language.ByteGRU(["a", "b", "c"])
    texts = ["x", "ab cd " * 15, "é" * 47, None, "word " * 5000, "z" * 94]  # shorter and longer than a stretch, and just as long
    got, known = net.label_documents(texts)
    assert known.tolist() == [True, True, True, False, True, True]
    np.testing.assert_allclose(got[known].sum(1), 1, rtol=1e-5)
    for i in (0, 1, 2, 5):  # read alone, whole, in the same surroundings
        raw = np.frombuffer(b" " * 8 + language.letters(texts[i]) + b" " * 8, np.uint8)
        if len(raw) <= language.LABELLED + 2 * language.CONTEXT:
            padded = np.pad(raw, (0, language.LABELLED + 2 * language.CONTEXT - len(raw)), constant_values=32)
            want = net.byte_labels(padded[:, None], 8)[:len(raw) - 16, 0].mean(0)
            np.testing.assert_allclose(got[i], want, rtol=1e-4)


def test_network_gradients():
    import numpy as np

    net = language.ByteGRU(["a", "b"], hidden=3)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    x, y = np.array([[97, 98], [99, 97], [98, 98]]), np.array([0, 1])
    _, grad = net.gradients(x, y)
    for name, at in (("frec", (1, 7)), ("brec", (0, 2)), ("fin", (97, 4)), ("out", (4, 1))):
        before, step = net.p[name][at], 1e-3
        losses = []
        for d in (step, -step):
            net.p[name][at] = before + d
            losses.append(net.gradients(x, y)[0])
        net.p[name][at] = before
        assert grad[name][at] == pytest.approx((losses[0] - losses[1]) / (2 * step), rel=0.02, abs=1e-5)


def test_quality_classifier_rejects_junk_and_keeps_clean_texts(spark):
    rng = random.Random(1)
    clean = [" ".join(words(rng, 80)) for _ in range(300)]
    junk = [" ".join(f"{w}###" for w in words(rng, 80, 5)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "en", "s", None) for i, t in enumerate([*clean, *junk, None, ""])], DOCS)
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 360, 2)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.drop_low_quality(docs, labels).collect()}
    assert kept >= set(range(300)) and not kept & set(range(300, 360))
    assert quality.drop_low_quality(docs, labels.where("quality = 1")).count() == 362


def test_quality_features_are_held_for_few_documents_at_once():
    column = pd.Series(["some words"] * 1201)
    sizes = [len(text) for text, _ in quality._views(column, column, column, ["some"])]
    assert sum(sizes) == 1201 and max(sizes) <= quality.AT_ONCE


def test_quality_classifier_rejects_toxic_texts(spark):
    # Made-up texts; "grobble" stands for an insult.
    rng = random.Random(2)
    texts = [words(rng, rng.randrange(40, 160)) for _ in range(400)]  # metadata say nothing
    for t in texts[300:]:
        for i in rng.sample(range(40), 2):
            t[i] = "Grobble,"
    docs = spark.createDataFrame([(i, " ".join(t), "en", "s", None) for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, 1, int(i >= 300)) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"] for r in quality.drop_low_quality(docs, quality.wanted(labels)).collect()}
    assert kept == set(range(300))


def test_quotes_link_messages(spark):
    # Made-up turns for this test.
    rows = [(1, 0, "user", "Where is the key?\nI need it."), (1, 1, "user", "On Monday someone wrote:\n> where is  the KEY\nUnder the mat."),
            (1, 2, "user", "> > Where is the key?\n> Under the mat.\n\nThanks"), (1, 3, "user", "> never written\nNew topic"), (1, 4, None, None), (2, 0, "user", "> Under the mat.\nHm")]
    got = {(r["conv_id"], r["turn"]): r for r in threads.link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert [(got[k]["reply_to"], got[k]["thread"], got[k]["depth"]) for k in sorted(got)] == [
        (None, 0, 0), (0, 0, 1), (1, 0, 2), (None, 3, 0), (None, 4, 0), (None, 0, 0)]
    assert got[1, 1]["text"] == "Under the mat." and got[1, 2]["text"] == "Thanks" and got[1, 4]["text"] == ""


def test_deeper_quotes_lead_to_their_originals(spark):
    # Made-up turns for this test.
    rows = [(1, 0, "user", "Where is the key?"), (1, 1, "user", "Under the mat."), (1, 2, "user", ">> Where is the key?\nFound it."),
            (1, 3, "user", "> From elsewhere.\n>> Under the mat.\n>> Where is the key?\n>>> Where is the key?\nGood."),
            (1, 4, "user", "> Found it.\n>> Where is the key?\n>> Under the mat.\nFine.")]
    got = threads.link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("turn").collect()
    # Turn 3 quotes turns 0 and 1 alike at its second level: the later one counts.  In turn 4 the nearest level decides.
    assert [r["reply_to"] for r in got] == [None, None, 0, 1, 2]
    assert threads.link_quotes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    assert repeats.remove_repeats(none).count() == simhash.drop_near_duplicates(none).count() == mixing.mixed_documents(none).count() == 0
    assert contamination.drop_contaminated(docs, bench).count() == docs.count()
    assert urls.filter_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
