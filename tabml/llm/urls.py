"""URL filtering: host and path rules first, then a character language-model ratio.

URLs that no rule decides are judged by two variable-order Markov models of characters,
one of accepted and one of rejected URLs.  Each order is smoothed with the next lower one, and the
score is the mean log-likelihood difference per character.  They learn from labelled URLs.  Where there are
none, they learn from the URLs to judge: those whose host has a word of ``REJECTED_TERMS`` between its dots,
hyphens and digits count as rejected.  That finds little beyond the words listed, as unlisted bad hosts then count as accepted.

Everything runs as DataFrame expressions.  URLs that differ only in their digits are one
pattern, scored once.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import settle, table

# (host, path, verdict): a rule covers the host, all its subdomains and every path that starts with its own.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
# Whole words of host names that mark gambling, adult, pharmacy, fraud, spam and advert hosts: examples of what to reject.
REJECTED_TERMS = tuple("""
baccarat bet bets betting bingo blackjack bookmaker casino casinos gambling jackpot lottery lotto poker roulette slots sportsbook wager
adult camgirls cams erotic erotik escort escorts fetish hentai milf naked nude nudes porn porno sex sexo sexy xxx
cialis levitra pharma pills steroids tramadol viagra xanax
cracked keygen malware phishing ransomware scam spyware torrent torrents trojan virus warez
backlinks clickbait payday replica spam spammer
ad ads adserver adservice advert adverts banners clicktrack doubleclick popunder popup popups
""".split())
ORDER = 4
PRIOR = 2.0  # weight of the lower order's estimate, in characters seen
SYMBOLS = 34  # letters, 0, . / - _ ^ $ and * for any other: at most 34^4 sequences, so the models can be broadcast


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty for NULL or a text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; NULL where none does."""
    rule = verdict = F.lit(None).cast("string")
    for h, p, v in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == h) | host.endswith(f".{h}")) & path.startswith(p)
        rule, verdict = F.when(fits, F.lit(h + p)).otherwise(rule), F.when(fits, F.lit(v)).otherwise(verdict)
    return rule, verdict


def _sequences(patterns: DataFrame) -> DataFrame:
    """One row per character of each pattern, with the characters before it."""
    padded = F.concat(F.lit("^" * (ORDER - 1)), "pattern", F.lit("$"))
    return patterns.withColumn("text", padded).withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.length("text") - (ORDER - 1)))).withColumn("gram", F.expr(f"substring(text, at, {ORDER})")).drop("text", "at")


def markov_models(patterns: DataFrame) -> list[DataFrame]:
    """For each order, highest first: (gram, ratio), the log ratio of the gram's last character given the ones before."""
    counts = settle(_sequences(patterns).groupBy("gram").agg(
        F.sum(F.when(~F.col("rejected"), F.col("n")).otherwise(0)).alias("yes"), F.sum(F.when(F.col("rejected"), F.col("n")).otherwise(0)).alias("no")))
    lower, models = None, []
    for k in range(1, ORDER + 1):
        grams = counts.groupBy(F.expr(f"right(gram, {k})").alias("gram")).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")).withColumn(
            "context", F.expr(f"left(gram, {k - 1})"))
        contexts = grams.groupBy("context").agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
        grams = grams.join(contexts, "context")
        if lower is None:
            grams = grams.withColumns({"low_yes": F.lit(1 / SYMBOLS), "low_no": F.lit(1 / SYMBOLS)})
        else:
            grams = grams.withColumn("suffix", F.expr(f"right(gram, {k - 1})")).join(
                lower.select(F.col("gram").alias("suffix"), F.col("p_yes").alias("low_yes"), F.col("p_no").alias("low_no")), "suffix")
        lower = settle(grams.select("gram", *[((F.col(c) + PRIOR * F.col(f"low_{c}")) / (F.col(f"all_{c}") + PRIOR)).alias(f"p_{c}") for c in ("yes", "no")]))
        models.insert(0, lower.select("gram", (F.log("p_yes") - F.log("p_no")).alias("ratio")))
    return models


def score_patterns(patterns: DataFrame, models: list[DataFrame]) -> DataFrame:
    """(pattern, rejected, n, score): mean log ratio per character, each from the longest sequence the models know."""
    rows = _sequences(patterns)
    for i, m in enumerate(models):
        known = m.select(F.col("gram").alias(f"g{i}"), F.col("ratio").alias(f"r{i}"))
        rows = rows.join(F.broadcast(known), F.expr(f"right(gram, {ORDER - i})") == F.col(f"g{i}"), "left")
    ratio = F.coalesce(*[F.col(f"r{i}") for i in range(len(models))], F.lit(0.0))
    return rows.groupBy("pattern", "rejected", "n").agg(F.avg(ratio).alias("score"))


def _pattern(host: Column, path: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(F.lower(F.concat(host, path)), "[0-9]+", "0"), "[^a-z0./_-]", "*")


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
                rejected_terms: Sequence[str] = REJECTED_TERMS, labelled: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every page.

    ``labelled`` holds examples (url, rejected) to learn from, with ``rejected`` true or false; NULL labels are left out.
    The cut lies midway between the scores that nearly all accepted and nearly all rejected examples
    keep to.  Without examples of both kinds, and for URLs without host and path, the verdict is "allow".
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select(F.col("page_id"), host.alias("host"), path.alias("path")).withColumn("pattern", _pattern(F.col("host"), F.col("path")))
    listed = F.arrays_overlap(F.split("host", "[^a-z]+"), F.array(*map(F.lit, rejected_terms)).cast("array<string>"))
    parts = parts.withColumn("rejected", listed if labelled is None else F.lit(False))
    patterns = settle(parts.groupBy("pattern", "rejected").agg(F.count("*").alias("n")))
    examples = patterns
    if labelled is not None:
        examples = settle(labelled.where("rejected is not null").select(_pattern(host, path).alias("pattern"), F.col("rejected").cast("boolean"))
                          .groupBy("pattern", "rejected").agg(F.count("*").alias("n")))
    models = markov_models(examples)
    scores = settle(score_patterns(patterns, models))
    cut = (scores if labelled is None else score_patterns(examples, models)).where("pattern != ''").agg(
        F.percentile_approx(F.when(~F.col("rejected"), F.col("score")), 0.01, 10000).alias("yes"),
        F.percentile_approx(F.when(F.col("rejected"), F.col("score")), 0.99, 10000).alias("no")).first()
    limit = None if cut["yes"] is None or cut["no"] is None else (cut["yes"] + cut["no"]) / 2
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = F.when((F.col("pattern") != "") & (F.col("score") < F.lit(limit).cast("double")), "block").otherwise("allow")
    return parts.join(scores.drop("n"), ["pattern", "rejected"], "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, judged).alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return filter_urls(table(spark, data_dir, "pages"))
