"""How far the word use of each source lies from that of the other sources of its language.

Words are counted once inside the tasks that read the texts, so a hot source
reaches the shuffle as one row per word and task.  The comparison of all
sources with each other is laid out as a cube: a task owns one cell of
(group block, group block, term block), receives the two slices of counts that
it needs, and returns partial sums for the pairs of groups in its cell.  Adding
them up along the term axis gives the distances.  No task holds all terms of a
pair of sources or all sources of a term.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopstock.operators.matching import rank_within
from loopstock.session import materialize

#: Groups and terms along one side of a cell: at most 2 x 64 x 4,096 counts, 4 MB as numbers.
GROUP_BLOCK, TERM_BLOCK = 64, 4096
#: A task hands on its counts when it holds this many words.
HELD_WORDS = 400_000
#: Longest piece of a text whose words are held as a list at once.
PIECE_BYTES = 1 << 20

#: Byte by byte: A-Z to lower case, other letters and bytes above 127 as they are, anything else to a space.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded size."""
    start, text = 0, text.translate(TERM_BYTES)
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def count_terms(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of every term and the documents that hold it.

    Every group also has one row without a term, so groups without terms stay.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def handed_on() -> pa.RecordBatch:
            rows = [(*group, term, n, docs[term]) for group, (counts, docs) in found.items() for term, n in counts.items()]
            rows += [(*group, None, 0, 0) for group in found]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()))]
            columns[2] = columns[2].cast(pa.string())
            return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

        for batch in batches:
            for of_lang, of_source, value in zip(*(column.to_pylist() for column in batch.columns)):
                counts, holding = found.setdefault((of_lang, of_source), (Counter(), Counter()))
                own: set[bytes] = set()
                for words in terms(value):
                    counts.update(words)
                    own.update(words)
                holding.update(own)
            if sum(len(counts) for counts, _ in found.values()) > HELD_WORDS:
                yield handed_on()
                found.clear()
        if found:
            yield handed_on()

    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang, source)], F.coalesce(text, F.lit("")).cast("binary"))
    counted = filled.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def scaled_share(n: Column, total: Column, vocabulary: Column, smoothing: int, scale: int) -> Column:
    """``1 + floor(scale * (n + smoothing) / (total + smoothing * vocabulary))``, exact beyond 64 bits; 0 without terms."""
    above = (n + smoothing).cast("decimal(20,0)") * F.lit(scale).cast("decimal(12,0)")
    below = (total + F.lit(smoothing).cast("bigint") * vocabulary).cast("decimal(20,0)")
    return F.when(vocabulary > 0, F.call_function("div", above, below) + 1).otherwise(F.lit(0).cast("bigint"))


def compare_cell(cell: pa.Table) -> pa.Table:
    """Partial distances of the pairs of groups in one cell.

    A row without a term names a group, its share for a count of 0 (``p``) and,
    in the first term block only, the size of the vocabulary (``extra``).  So
    terms that neither group has are counted without being listed.
    """
    is_head = pc.is_null(cell["term"])
    heads, rows = cell.filter(is_head).sort_by("source"), cell.filter(pc.invert(is_head))
    groups, zero = heads["source"].to_pylist(), heads["p"].to_numpy()
    listed = rows["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(zero[:, None], len(listed.dictionary), axis=1)
    at = pc.index_in(rows["source"], heads["source"].combine_chunks())
    shares[at.to_numpy(), listed.indices.to_numpy()] = rows["p"].to_numpy()
    low, high, block = cell["low"][0].as_py(), cell["high"][0].as_py(), heads["block"].to_numpy()
    unlisted = max(heads["extra"].to_pylist()) - len(listed.dictionary)
    one, other, value = [], [], [np.empty(0, np.int64)]
    for i in np.flatnonzero(block == low):
        pairs = np.arange(i + 1, len(groups)) if low == high else np.flatnonzero(block != low)
        one += [groups[i]] * len(pairs)
        other += [groups[j] for j in pairs]
        value.append(np.abs(shares[pairs] - shares[i]).sum(axis=1) + np.abs(zero[pairs] - zero[i]) * unlisted)
    languages = pa.array([cell["lang"][0].as_py()] * len(one), pa.string())
    return pa.table([languages, pa.array(one, pa.string()), pa.array(other, pa.string()), np.concatenate(value)], ["lang", "one", "other", "value"])


def source_divergence(
    docs: DataFrame,
    min_docs: int = 30,
    smoothing: int = 5,
    scale: int = 1_000_000_000,
    top_terms: int = 50,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """Distances between the sources of each language, and the terms that each source uses most above its language.

    Terms are runs of letters (A-Z lower-cased) and characters beyond ASCII.
    Those in at least ``min_docs`` documents of a language are kept for it.  A
    group's share of a term is ``1 + floor(scale * (count + smoothing) / (N +
    smoothing * V))`` with N the group's kept occurrences and V the number of
    kept terms.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` has every
    other source of the language with the summed difference of shares over all
    kept terms; part ``term`` the ``top_terms`` terms by which the source's
    share exceeds the language's.  Ranks run from the highest value, ties by
    item.

    Null texts, languages and sources count as empty ones; rows that repeat
    count each; texts of any length are read whole; other columns play no part.
    An empty table gives no rows.  A language without kept terms has distances 0.
    """
    by_term = Window.partitionBy("lang", "term")
    counted = count_terms(docs, text, lang, source).withColumns(
        {"lang_docs": F.sum("docs").over(by_term), "lang_n": F.sum("n").over(by_term), "first": F.min("source").over(by_term) == F.col("source")}
    )
    kept = materialize(counted.filter(F.col("term").isNull() | (F.col("lang_docs") >= min_docs)).drop("docs", "lang_docs"), "term-counts")
    has_term = F.col("term").isNotNull()
    langs = kept.groupBy("lang").agg(
        F.count_if(has_term & F.col("first")).alias("vocabulary"), F.sum("n").alias("lang_total"), F.count_if(~has_term).alias("groups")
    )
    totals = (
        kept.groupBy("lang", "source")
        .agg(F.sum("n").alias("total"))
        .join(langs, "lang")
        .withColumns(
            {
                "group_blocks": F.ceil(F.col("groups") / GROUP_BLOCK).cast("int"),
                "term_blocks": F.greatest(F.ceil(F.col("vocabulary") / TERM_BLOCK), F.lit(1)).cast("int"),
            }
        )
    )

    def share(n: str | Column, total: str) -> Column:
        return scaled_share(F.col(n) if isinstance(n, str) else n, F.col(total), F.col("vocabulary"), smoothing, scale)

    held = kept.filter(has_term).join(totals, ["lang", "source"]).withColumn("p", share("n", "total"))
    heads = totals.select(
        "*", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)).alias("term_block"), share(F.lit(0).cast("bigint"), "total").alias("p")
    )
    block = F.pmod(F.xxhash64("source"), F.col("group_blocks")).cast("int").alias("block")
    slices = held.select(
        "lang", "source", "term", "p", F.lit(0).cast("bigint").alias("extra"), block, "group_blocks", F.pmod(F.xxhash64("term"), F.col("term_blocks")).cast("int").alias("term_block")
    ).unionByName(
        heads.select(
            "lang", "source", F.lit(None).cast("string").alias("term"), "p", F.when(F.col("term_block") == 0, F.col("vocabulary")).otherwise(0).alias("extra"), block, "group_blocks", "term_block"
        )
    )
    cells = slices.select("*", F.explode(F.sequence(F.lit(0), F.col("group_blocks") - 1)).alias("partner")).select(
        "lang", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"), "term_block", "block", "source", "term", "p", "extra"
    )
    partial = cells.groupBy("lang", "low", "high", "term_block").applyInArrow(compare_cell, "lang string, one string, other string, value bigint")
    distance = partial.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("one").alias("item"))))
    pairs = distance.select("lang", both.alias("pair"), "value").select("lang", "pair.source", "pair.item", "value")
    order = [F.col("value").desc(), F.col("item")]
    ranked_pairs = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))
    above = held.withColumn("value", F.col("p") - share("lang_n", "lang_total")).filter((F.col("n") > 0) & (F.col("value") > 0))
    ranked_terms = rank_within(above.select("lang", "source", F.col("term").alias("item"), "value"), ["lang", "source"], order, top_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return ranked_pairs.withColumn("part", F.lit("pair")).select(columns).unionByName(ranked_terms.withColumn("part", F.lit("term")).select(columns))
