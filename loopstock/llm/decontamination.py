"""Benchmark decontamination with a positional inverted index.

The passages to look for are windows of consecutive benchmark words.  The
corpus is indexed by word: each posting is a word, its document and its
position.  A window can only occur where its rarest word occurs, so the search
reads just the postings of those words (rarest by their frequency in the whole
corpus), shifts each by the word's offset in the window, and intersects with
the other words of the window at their own offsets.  With ``slack`` the other
words need only stand nearby, in any order.

Everything is built-in DataFrame operations.  Postings are never written out:
they stream from the document scan into a hash join with the windows.  The
windows are searched in blocks of bounded size, so each broadcast is bounded
however large the benchmark grows.

Documents without words have no hits.  An item without words is never found.
Rows that share an id but not a text are kept apart.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopstock.llm.expressions import text_key
from loopstock.session import materialize

#: Bytes of window text that are broadcast at once.
BLOCK_BYTES = 32_000_000


def plain_words(text: Column) -> Column:
    """Words of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    apart = F.split(lowered, "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")
    return F.array_remove(apart, "")


def passages(benchmark: DataFrame, width: int) -> DataFrame:
    """``item_id, window``: every run of ``width`` words; the whole of a shorter item."""
    item = benchmark.select("item_id", plain_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (width - 1), F.lit(1)))
    return (
        item.select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start"), F.lit(width)).alias("window"))
        .distinct()
    )


def in_blocks(windows: DataFrame) -> list[DataFrame]:
    """``windows`` in parts that are each small enough to broadcast."""
    total = windows.agg(F.sum(F.length(F.array_join("window", " ")) + 16 * F.size("window"))).first()[0] or 0
    n = total // BLOCK_BYTES + 1
    return [windows.filter(F.pmod(F.xxhash64("window"), F.lit(n)) == k) for k in range(n)]


def with_rarest_word(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Adds the word of each window that is rarest in ``docs``, and its offset."""
    postings = docs.select(F.explode(plain_words(F.col("text"))).alias("word"))
    counted = None
    for block in in_blocks(windows):
        wanted = block.select(F.explode("window").alias("word")).distinct()
        found = postings.join(F.broadcast(wanted), "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        counted = found if counted is None else counted.unionByName(found).groupBy("word").agg(F.max("n").alias("n"))
    terms = windows.select("window", F.posexplode("window").alias("offset", "word")).distinct()
    rarest = (
        terms.join(counted, "word", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "word")).alias("rarest"))
    )
    return windows.join(rarest, "window").filter("rarest.n > 0").select("item_id", "window", "rarest.offset", "rarest.word")


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, slack: int = 0) -> DataFrame:
    """``doc_id, text_key, item_id, start, length``: where documents hold benchmark passages.

    ``start`` counts words from 0.  With ``slack`` above 0, a passage also
    matches where all its words stand within that many words of its place.
    """
    windows = materialize(with_rarest_word(passages(benchmark, width), docs), "benchmark-windows")
    postings = docs.select("doc_id", text_key().alias("text_key"), plain_words(F.col("text")).alias("words")).select(
        "doc_id", "text_key", "words", F.posexplode("words").alias("position", "word")
    )
    start, length = F.col("position") - F.col("offset"), F.size("window")
    if slack:
        first = F.greatest(start - slack, F.lit(0))
        around = F.slice("words", first + 1, start + length + slack - first)
        agrees = F.size(F.array_except("window", around)) == 0
        start = F.greatest(start, F.lit(0))
    else:
        agrees = (start >= 0) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("window"))
    found = None
    for block in in_blocks(windows):
        hits = postings.join(F.broadcast(block), "word").filter(agrees)
        hits = hits.select("doc_id", "text_key", "item_id", start.alias("start"), length.alias("length"))
        found = hits if found is None else found.unionByName(hits)
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """``doc_id, text_key, n_hit, items``: words inside passages and the sorted items found, for documents with any."""
    return (
        find_passages(docs, benchmark, width)
        .groupBy("doc_id", "text_key")
        .agg(
            F.collect_set(F.struct("start", "length")).alias("spans"),
            F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
        )
        .select(
            "doc_id",
            "text_key",
            F.size(
                F.array_distinct(
                    F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
                )
            )
            .cast("long")
            .alias("n_hit"),
            "items",
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, unchanged."""
    hits = find_passages(docs, benchmark, width).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    return docs.join(hits, docs["doc_id"].eqNullSafe(hits["_id"]) & (text_key() == hits["_key"]), "left_anti")
