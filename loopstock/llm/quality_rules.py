"""Quality rules: reject documents by a cascade of cheap-to-dear text rules.

Every rule is a boolean column that is true for a document to reject.  A
document is rejected when any rule fires, so the order never changes the
verdict, only the work: ``order_rules`` times each rule and counts what it rejects
on a small sample, orders the rules by rejections per second, and chains them
in one conditional expression.  Spark evaluates a branch only for documents
that no earlier rule rejected.

All expressions are built in and act on one row at a time: no shuffle, no
Python on the executors, and memory bounded by the longest document.

Null and empty texts have no words and are rejected as too short.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopstock.llm.expressions import bind, words

SYMBOLS = "#*$%&|<>"

#: Documents timed to order the rules.  The bound affects only the order of evaluation.
SAMPLE_ROWS = 500


def n_symbols(text: Column) -> Column:
    """Characters that markup and noise are made of."""
    return F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long")


def n_dup_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    return bind(lines, lambda kept: (F.size(kept) - F.size(F.array_distinct(kept))).cast("long"))


def n_repeat_words(word_list: Column, width: int = 3) -> Column:
    """Words inside ``width``-word windows that occur twice or more in the text, the first included.

    Windows are compared by a 64-bit hash.  Texts without a repeated window
    stop at a hash-set comparison; the others sort their windows once, mark
    those with an equal neighbour and add up the words they cover.
    """

    def covered(keys: Column) -> Column:
        by_key = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        nothing = F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last"))

        def repeated(ordered: Column) -> Column:
            twins = F.filter(
                ordered,
                lambda e, i: F.get(ordered, i - 1)["key"].eqNullSafe(e["key"])
                | F.get(ordered, i + 1)["key"].eqNullSafe(e["key"]),
            )
            return F.sort_array(F.transform(twins, lambda e: e["at"]))

        return F.aggregate(
            bind(by_key, repeated),
            nothing,
            lambda acc, at: F.struct((acc["n"] + F.least(F.lit(width), at - acc["last"])).alias("n"), at.alias("last")),
            lambda acc: acc["n"].cast("long"),
        )

    def windows(w: Column) -> Column:
        return F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - (width - 1), F.lit(0))),
            lambda first, i: F.xxhash64(first, *[F.get(w, i + k) for k in range(1, width)]),
        )

    return bind(
        bind(word_list, windows),
        lambda keys: F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0).cast("long")).otherwise(covered(keys)),
    )


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of the whole text."""
    plain = F.coalesce(F.col(text), F.lit(""))
    counted = docs.withColumn(
        "_stats",
        bind(
            words(plain),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                n_repeat_words(w).alias("n_repeat_words"),
            ),
        ),
    )
    return counted.withColumns(
        {
            "n_words": F.col("_stats.n_words"),
            "word_chars": F.col("_stats.word_chars"),
            "n_symbols": n_symbols(plain),
            "n_dup_lines": n_dup_lines(plain),
            "n_repeat_words": F.col("_stats.n_repeat_words"),
        }
    ).drop("_stats")


#: A rule takes the counts of a document by name and is true for a document to reject.
Rule = Callable[[dict[str, Column]], Column]


def rules(min_words: int = 50) -> dict[str, Rule]:
    """The rejection rules, each computed from one document alone."""
    return {
        "too_short": lambda n: n["n_words"] < min_words,
        "symbols": lambda n: n["n_symbols"] * 10 > n["n_words"],
        "repeated_lines": lambda n: n["n_dup_lines"] * 2 > n["n_lines"],
        "repeated_words": lambda n: n["n_repeat_words"] * 100 > n["n_words"] * 50,
    }


def counts(plain: Column, word_list: Column) -> dict[str, Column]:
    """What the rules look at, as expressions that are computed only where a rule needs them."""
    return {
        "n_words": F.size(word_list),
        "n_symbols": n_symbols(plain),
        "n_lines": F.size(F.split(plain, "\n")),
        "n_dup_lines": n_dup_lines(plain),
        "n_repeat_words": n_repeat_words(word_list),
    }


def order_rules(docs: DataFrame, candidates: dict[str, Rule], text: str = "text") -> list[str]:
    """Rule names by rejections per second on a sample of ``docs``, best first."""
    plain = F.coalesce(F.col(text), F.lit(""))
    sample = docs.select(plain.alias("text"), words(plain).alias("words")).limit(SAMPLE_ROWS).persist()
    try:
        sample.count()
        gain = {}
        for name, rule in candidates.items():
            start = time.perf_counter()
            rejected = sample.agg(F.count_if(rule(counts(F.col("text"), F.col("words"))))).first()[0]
            gain[name] = rejected / (time.perf_counter() - start)
    finally:
        sample.unpersist()
    return sorted(candidates, key=lambda name: (-gain[name], name))


def first_hit(candidates: dict[str, Rule], order: list[str], known: dict[str, Column]) -> Column:
    """The first rule of ``order`` that rejects the document, or null; later rules are then not evaluated."""
    verdict = F.lit(None).cast("string")
    for name in reversed(order):
        verdict = F.when(candidates[name](known), F.lit(name)).otherwise(verdict)
    return verdict


def report(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every count and ``rejected_by``: the cascade over counts that are wanted anyway."""
    candidates = rules()
    order = order_rules(docs, candidates, text)
    counted = text_statistics(docs, text)
    n_lines = F.size(F.split(F.coalesce(F.col(text), F.lit("")), "\n"))
    known = {name: F.col(name) for name in ("n_words", "n_symbols", "n_dup_lines", "n_repeat_words")} | {"n_lines": n_lines}
    return counted.withColumn("rejected_by", first_hit(candidates, order, known))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, unchanged."""
    candidates = rules()
    order = order_rules(docs, candidates, text)
    plain = F.coalesce(F.col(text), F.lit(""))
    rejected_by = bind(words(plain), lambda w: first_hit(candidates, order, counts(plain, w)))
    return docs.filter(rejected_by.isNull())
