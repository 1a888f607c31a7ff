r"""Document quality by weak supervision.

Simple rules each vote that a text is good or bad, or abstain.  No rule decides
alone: expectation-maximisation estimates from the votes themselves how often each
rule is right, and a text is kept when its posterior probability of being good is
high enough.  Everything per document is a Spark SQL expression; only the counts
of vote patterns, at most three to the power of the number of rules, are collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import fresh_dir
from quarry.sources.files import write_table
from quarry.sources.tables import read_table

SPACE = " \t\n\x0b\f\r"
WINDOW = 5
RULES = ("symbols", "capitals", "plain_words", "repetition", "repeated_lines", "word_length", "vocabulary",
         "punctuation")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "[ \\t-\\r]+"))


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a five-word window found twice or more in ``words``.

    Windows are compared by a 64-bit hash.
    """
    def covered(hashes: Column) -> Column:
        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            last = F.size(s) - 1
            return F.array_sort(F.transform(F.filter(
                F.transform(s, lambda x, j: F.struct(x["i"].alias("i"), (
                    ((j > 0) & (F.get(s, j - 1)["h"] == x["h"])) | ((j < last) & (F.get(s, j + 1)["h"] == x["h"]))
                ).alias("twice"))), lambda x: x["twice"]), lambda x: x["i"]))

        def length(p: Column) -> Column:
            return F.aggregate(p, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda a, i: F.struct(
                (i + WINDOW).alias("end"), (a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n")))["n"]

        return let(let(ranked, starts), length)

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                          lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    count = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) < WINDOW, 0).otherwise(count)


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of every text from which the rules vote; a null text has no words."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    counted = let(words_of(text), lambda w: F.struct(
        F.size(w).alias("n_words"), F.char_length(F.array_join(w, "")).alias("word_chars"),
        F.size(F.array_distinct(w)).alias("n_distinct"), repeated_words(w).alias("n_repeat_words")))
    row = F.struct(
        counted.alias("w"), F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        let(lines, F.size).alias("n_lines"), F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_count(text, F.lit(r"[.,;:?](?=\s|$)")).alias("n_stops"),
        F.regexp_count(text, F.lit(r"(?<!\S)\p{L}+[.,;:?!]?(?!\S)")).alias("n_plain"))
    found = docs.select(F.col(id_col), F.explode(F.array(row)).alias("m"))
    return found.select(id_col, *[F.col(f"m.{c}").cast("long").alias(c.split(".")[-1]) for c in (
        "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words", "w.n_distinct", "n_lines",
        "n_capitals", "n_stops", "n_plain")])


def votes() -> dict[str, Column]:
    """Each rule's vote from the measures: 1 for good, -1 for bad, 0 to abstain."""
    def vote(bad: Column, good: Column, known: Column = F.lit(True)) -> Column:
        return F.when(known & bad, -1).when(known & good, 1).otherwise(0)

    words = F.greatest("n_words", F.lit(1))
    symbols, capitals = F.col("n_symbols") / words, F.col("n_capitals") / F.greatest("word_chars", F.lit(1))
    repeats, lines = F.col("n_repeat_words") / words, F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))
    length, stops = F.col("word_chars") / words, F.col("n_stops") / words
    some = F.col("n_words") >= 20
    return dict(zip(RULES, (
        vote(symbols > 0.2, symbols < 0.05), vote(capitals > 0.3, capitals < 0.1, F.col("word_chars") >= 20),
        vote(F.col("n_plain") / words < 0.7, F.col("n_plain") / words > 0.9),
        vote(repeats > 0.2, repeats < 0.05, some), vote(lines > 0.3, lines == 0, F.col("n_lines") >= 2),
        vote((length < 2.5) | (length > 12), length.between(3, 9)),
        vote(F.col("n_distinct") / words < 0.2, F.col("n_distinct") / words > 0.4, some & (F.col("n_words") <= 2000)),
        vote((stops < 0.01) | (stops > 0.6), stops.between(0.03, 0.4), some))))


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Log odds of being good: the prior's, and what each vote of each rule adds.

    ``patterns`` are vote patterns with their counts.  Starts from the votes, a
    bad one counting as three good ones.  Every probability is smoothed by one
    pseudo-count, and an abstention adds nothing.
    """
    width = len(patterns[0][0]) if patterns else 0
    good = [1 / (1 + math.exp(-sum(v if v > 0 else 3 * v for v in p))) for p, _ in patterns]
    prior, weights = 0.0, [{-1: 0.0, 0: 0.0, 1: 0.0} for _ in range(width)]
    total = sum(n for _, n in patterns)
    for _ in range(rounds):
        mass = sum(g * n for g, (_, n) in zip(good, patterns))
        prior = math.log((mass + 1) / (total - mass + 1))
        for rule in range(width):
            cast = [(g, p[rule], n) for g, (p, n) in zip(good, patterns) if p[rule]]
            in_good, in_bad = sum(g * n for g, _, n in cast), sum((1 - g) * n for g, _, n in cast)
            for value in (-1, 1):
                share_good = (sum(g * n for g, v, n in cast if v == value) + 1) / (in_good + 2)
                share_bad = (sum((1 - g) * n for g, v, n in cast if v == value) + 1) / (in_bad + 2)
                weights[rule][value] = math.log(share_good / share_bad)
        good = [1 / (1 + math.exp(-max(-500.0, min(500.0, prior + sum(w[v] for w, v in zip(weights, p))))))
                for p, _ in patterns]
    return prior, weights


def judge(measured: DataFrame, least: float = 0.5) -> DataFrame:
    """Add ``p_good``, ``base_failed`` and ``kept`` to measured documents.

    A document fails outright with fewer than ten words, or with over a fifth of
    its words in repeated windows.  Any other is kept when the posterior
    probability of good quality is at least ``least``.
    """
    cast = votes()
    rows = measured.groupBy(*[v.alias(k) for k, v in cast.items()]).count().collect()
    prior, weights = fit_votes(sorted((tuple(r[:-1]), r[-1]) for r in rows))
    odds = F.lit(prior)
    for vote, weight in zip(cast.values(), weights):
        odds = odds + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(weight[0])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (measured.withColumn("p_good", 1 / (1 + F.exp(-odds))).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= least)))


def rate_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """Measures and verdict of every document, one row each.

    The measures are stored in the shared checkpoint folder, because the votes are
    read twice: once to fit the rules' accuracies and once to judge.
    """
    stored = write_table(measures(docs, id_col, text_col), fresh_dir(docs.sparkSession, "quality"))
    return judge(stored, least)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    return rate_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")
