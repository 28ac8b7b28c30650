"""Removal of long passages that occur more than once in a corpus.

A byte belongs to a repeated passage when some string of ``length`` bytes that
covers it also starts anywhere else, in the same document or another one.
Repeats are judged on the whole corpus as given, not on what is left of it.

Suffixes are compared where equal ones meet.  Every stretch of ``length``
bytes is keyed by its anchor, the short substring in it with the smallest
hash, so equal stretches have equal anchors wherever they stand.  Neighbouring
stretches share anchors and travel together as one run.

1. Each document lists its runs: anchor, and hash of the run's bytes.
2. Runs are counted per anchor and bytes, combined before the shuffle.  An
   anchor that occurs once holds no repeat; runs with equal bytes are repeats
   as a whole.  A passage copied a million times leaves one row here.
3. Only runs that share an anchor but not their bytes need a closer look (the
   ends of passages).  One copy of each is cut from its document and sent to
   its anchor's task.  There the bytes are put in suffix order, and for every
   position the nearest smaller positions in that order tell whether it has an
   earlier match of full length (its longest previous factor) or a later one.
   An anchor whose runs are too many for one task (a common phrase in ever
   different text) is split: its stretches are counted by their hashes instead.
4. The findings are joined to all runs and gathered per document.  A bitmap of
   the findings first drops the runs, and spares the documents, without any.

With ``keep_first`` the earliest copy of a passage stays (documents in order
of id, then text), otherwise every copy goes.  Null texts count as empty.
Rows with the same id and text are copies of each other; ``keep_first`` treats
them as one document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopstock.llm.expressions import text_key
from loopstock.llm.hashing import BASES, SubstringHashes, sliding_min
from loopstock.llm.key_filter import with_possible
from loopstock.llm.unit_cache import in_batches
from loopstock.session import broadcast_if_small, materialize

#: Bytes of the substrings that serve as anchors.
ANCHOR = 32

#: Bytes of documents or runs that a task handles at once.
BATCH_BYTES = 1_000_000

#: Anchors with more bytes of different runs are split over tasks.
ANCHOR_BYTES = 1_000_000

#: Up to so many shared anchors are sent to every task, which saves a shuffle of the runs.
BROADCAST_ROWS = 1_000_000

RUN = "doc_id {id}, text_key bigint, start bigint, n bigint, anchor bigint, digest bigint, inner boolean"


def find_runs(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """Runs of consecutive stretches with equal anchors.

    ``doc`` (index into ``texts``), ``start``, ``n`` stretches, ``anchor``,
    ``digest`` of all bytes they cover, and ``inner``: whether the anchor
    stands in the run more than once.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    if len(data) < length:
        return {}
    hashes = SubstringHashes(data)
    at = np.arange(len(data) - ANCHOR + 1)
    grams = hashes.of(at, at + ANCHOR)
    # Hash above, position below: the smallest names the leftmost (or rightmost) smallest anchor.
    low = np.uint64((1 << 30) - 1)
    high, at = grams & ~low, at.astype(np.uint64)
    width = length - ANCHOR + 1
    left = (sliding_min(high | at, width) & low).astype(np.int64)
    right = (low - (sliding_min(high | (low - at), width) & low)).astype(np.int64)
    doc = np.repeat(np.arange(len(texts)), sizes)[: len(left)]
    inside = np.flatnonzero(np.arange(len(left)) + length <= ends[doc])
    if not len(inside):
        return {}
    anchor, doc = grams[left[inside]], doc[inside]
    first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]))))
    last = np.concatenate((first[1:], [len(inside)])) - 1
    a, b = inside[first], inside[last]
    return {
        "doc": doc[first],
        "start": a - (ends - sizes)[doc[first]],
        "n": b - a + 1,
        "anchor": anchor[first].view(np.int64),
        "digest": SubstringHashes(data, BASES[1]).of(a, b + length).view(np.int64),
        "inner": left[a] != right[b],
    }


def matched(runs: list[bytes], length: int, keep_first: bool) -> list[list[tuple[int, int]]]:
    """For each run the ranges of positions whose next ``length`` bytes occur at another position of the runs.

    ``runs`` come in corpus order.  Suffixes are ranked by ever longer
    prefixes up to ``length``, so in suffix order equal ranks are full matches
    and the preceding position of equal rank is the nearest smaller one.
    """
    data = np.frombuffer(b"".join(runs), np.uint8)
    n = len(data)
    padded = np.concatenate((data, np.zeros(length, np.uint8))).astype(np.int64)
    known = min(7, length)
    rank = np.zeros(n, np.int64)
    for k in range(known):
        rank = (rank << 8) | padded[k : n + k]
    while True:
        rank = np.unique(rank, return_inverse=True)[1].astype(np.int64)
        if known == length:
            break
        step = min(known, length - known)
        after = np.concatenate((rank[step:], np.zeros(step, np.int64)))
        rank = rank * (n + 1) + after
        known += step
    sizes = np.array([len(r) for r in runs])
    begin = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    run = np.repeat(np.arange(len(runs)), counts)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    rank = rank[begin[run] + offset]
    order = np.argsort(rank, kind="stable")
    same = rank[order[1:]] == rank[order[:-1]]
    hit = np.zeros(len(run) + 2, np.int8)
    hit[order[1:][same] + 1] = 1
    if not keep_first:
        hit[order[:-1][same] + 1] = 1
    change = hit[1:-1] != 0
    edge = np.flatnonzero(np.concatenate(([True], (change[1:] != change[:-1]) | (run[1:] != run[:-1]), [True])))
    out: list[list[tuple[int, int]]] = [[] for _ in runs]
    for a, b in zip(edge[:-1].tolist(), edge[1:].tolist()):
        if change[a]:
            out[run[a]].append((int(offset[a]), int(offset[b - 1]) + 1))
    return out


def list_runs(docs: DataFrame, length: int) -> DataFrame:
    """The runs of every document."""

    def runs(batches):
        for b in batches:
            # Texts are taken one by one, so a worker never holds a whole Arrow batch twice.
            rows = zip(b.column(0).to_pylist(), b.column(1).to_pylist(), (text.as_py() for text in b.column(2)))
            for some in in_batches(rows, lambda row: len(row[2] or b""), BATCH_BYTES):
                found = find_runs([text or b"" for _, _, text in some], length)
                if found:
                    doc = pa.array(found.pop("doc"))
                    keys = [pa.array([row[k] for row in some], b.column(k).type).take(doc) for k in (0, 1)]
                    yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, found.values())], ["doc_id", "text_key", *found])

    rows = docs.select("doc_id", text_key().alias("text_key"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(runs, RUN.format(id=dict(docs.dtypes)["doc_id"]))


def texts_with(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``texts`` that can hold ``wanted`` runs, so that the others are not shuffled."""
    document = F.xxhash64("doc_id", "text_key")
    return with_possible(texts, document, wanted, document).filter("_possible").drop("_possible")


def cut_runs(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``wanted`` runs with their bytes, one row each."""
    per_doc = wanted.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.collect_list(F.struct("anchor", "digest", "start", "n")).alias("runs")
    )
    texts = docs.select("doc_id", text_key().alias("text_key"), F.col("text").cast("binary").alias("text"))
    texts = texts_with(texts, wanted)
    held = texts.join(per_doc, texts["doc_id"].eqNullSafe(per_doc["_id"]) & (texts["text_key"] == per_doc["_key"]))
    return held.select("doc_id", "text_key", "text", F.explode("runs").alias("run")).select(
        "doc_id",
        "text_key",
        "run.*",
        F.substring("text", F.col("run.start").cast("int") + 1, (F.col("run.n") + length - 1).cast("int")).alias("bytes"),
    )


def match_runs(runs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """``anchor, digest, ranges``: the matched positions of each run."""

    def by_anchor(batches):
        held, size, anchor = [], 0, None
        for b in batches:
            for row in zip(*[c.to_pylist() for c in b.columns]):
                if size >= BATCH_BYTES and row[0] != anchor:
                    yield held
                    held, size = [], 0
                anchor = row[0]
                held.append(row)
                size += len(row[5])
        if held:
            yield held

    def match(batches):
        for held in by_anchor(batches):
            held.sort(key=lambda row: (row[2] is not None, row[2], row[3], row[4]) if row[2] is not None else (False, 0, row[3], row[4]))
            ranges = matched([row[5] for row in held], length, keep_first)
            found = [(row[0], row[1], [{"a": a, "b": b} for a, b in r]) for row, r in zip(held, ranges) if r]
            if found:
                columns = [pa.array(c, t) for c, t in zip(zip(*found), types)]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "digest", "ranges"])

    types = [pa.int64(), pa.int64(), pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))]
    once = runs.dropDuplicates(["anchor", "digest"]).select("anchor", "digest", "doc_id", "text_key", "start", "bytes")
    placed = once.repartition("anchor").sortWithinPartitions("anchor")
    return placed.mapInArrow(match, "anchor bigint, digest bigint, ranges array<struct<a: bigint, b: bigint>>")


def match_stretches(runs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same as :func:`match_runs`, without bringing the runs of an anchor together."""

    def stretches(batches):
        for b in batches:
            rows = enumerate(b.column(5).to_pylist())
            for some in in_batches(rows, lambda row: len(row[1]), BATCH_BYTES):
                sizes = np.array([len(data) for _, data in some])
                counts = sizes - length + 1
                run = np.repeat(np.arange(len(some)), counts)
                offset = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
                at = (np.cumsum(sizes) - sizes)[run] + offset
                data = np.frombuffer(b"".join(data for _, data in some), np.uint8)
                stretch = SubstringHashes(data, BASES[1]).of(at, at + length).view(np.int64)
                of_run = [b.column(k).take(pa.array(run + some[0][0])) for k in range(5)]
                yield pa.RecordBatch.from_arrays([*of_run, pa.array(offset), pa.array(stretch)], names)

    names = ["anchor", "digest", "doc_id", "text_key", "start", "offset", "stretch"]
    once = runs.dropDuplicates(["anchor", "digest"]).select(*names[:5], "bytes")
    schema = ", ".join(f"{name} {dict(runs.dtypes).get(name, 'bigint')}" for name in names)
    listed = materialize(once.mapInArrow(stretches, schema), "passage-stretches")
    place = F.struct("doc_id", "text_key", "start", "offset")
    shared = listed.groupBy("anchor", "stretch").agg(F.count(F.lit(1)).alias("places"), F.min(place).alias("earliest"))
    shared = materialize(shared.filter("places > 1"), "shared-stretches")
    hits = listed.join(broadcast_if_small(shared, BROADCAST_ROWS), ["anchor", "stretch"])
    if keep_first:
        hits = hits.filter(~place.eqNullSafe(F.col("earliest")))
    one = F.struct(F.col("offset").alias("a"), (F.col("offset") + 1).alias("b"))
    return hits.groupBy("anchor", "digest").agg(F.collect_list(one).alias("ranges"))


def repeated_ranges(docs: DataFrame, length: int = 200, keep_first: bool = False) -> DataFrame:
    """``doc_id, text_key, ranges``: start positions (from a to before b) of repeated stretches, for documents with any."""
    runs = list_runs(docs, length)  # listed again for the last join, which takes less disk than keeping them
    variants = runs.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("doc_id", "text_key", "start", "n")).alias("first"),
        F.max("inner").alias("inner"),
    )
    variants = materialize(variants, "passage-variants")
    size = F.sum(F.col("first.n") + length - 1)
    shared = variants.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("variants"), F.max("inner").alias("within"), (size > ANCHOR_BYTES).alias("split")
    )
    shared = materialize(shared.filter("variants > 1 or within").select("anchor", "split"), "shared-anchors")
    variants = variants.drop("inner").join(broadcast_if_small(shared, BROADCAST_ROWS), "anchor", "left")
    variants = materialize(variants.filter("copies > 1 or split is not null"), "repeated-variants")
    # A run whose copies all go needs no closer look itself, but others may match parts of it.
    closer = variants.select("anchor", "digest", "first.*", "split")
    ranges = match_runs(cut_runs(docs, closer.filter("not split"), length), length, keep_first)
    split = closer.filter("split")
    if split.limit(1).count():
        ranges = ranges.unionByName(match_stretches(cut_runs(docs, split, length), length, keep_first))
    found = variants.join(ranges, ["anchor", "digest"], "left").filter("copies > 1 or ranges is not null")
    found = materialize(found.select("anchor", "digest", "copies", "first", "ranges"), "repeated-runs")
    here = F.struct("doc_id", "text_key", "start", "n")
    whole = ~here.eqNullSafe(F.col("first")) if keep_first else F.col("copies") > 1
    everything = F.array(F.struct(F.lit(0).cast("long").alias("a"), F.col("n").alias("b")))
    run = F.xxhash64("anchor", "digest")
    possible = with_possible(runs.drop("inner"), run, found, run).filter("_possible")
    hits = possible.join(found, ["anchor", "digest"]).select(
        "doc_id", "text_key", "start", F.when(whole, everything).otherwise(F.col("ranges")).alias("ranges")
    )
    moved = F.transform("ranges", lambda r: F.struct((F.col("start") + r["a"]).alias("a"), (F.col("start") + r["b"]).alias("b")))
    return (
        hits.filter("ranges is not null")
        .select("doc_id", "text_key", moved.alias("ranges"))
        .groupBy("doc_id", "text_key")
        .agg(F.flatten(F.collect_list("ranges")).alias("ranges"))
    )


def spans(ranges: list[dict], length: int) -> list[tuple[int, int]]:
    """Maximal stretches of bytes that the repeated strings cover."""
    out: list[tuple[int, int]] = []
    for a, b in sorted((r["a"], r["b"] + length - 1) for r in ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def with_cut(docs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """``docs`` with ``_cut``: the bytes left of the text, and the bytes and stretches removed."""
    found = repeated_ranges(docs, length, keep_first).withColumnsRenamed({"doc_id": "_id", "text_key": "_key", "ranges": "_ranges"})
    found = materialize(found, "passage-ranges")
    marked = with_possible(docs, F.xxhash64("doc_id", text_key()), found, F.xxhash64("_id", "_key"))
    # Only texts that can lose bytes are shuffled.
    some, others = marked.filter("_possible"), marked.filter("not _possible")
    same = some["doc_id"].eqNullSafe(found["_id"]) & (text_key() == found["_key"])
    joined = some.join(found, same, "left").unionByName(others, allowMissingColumns=True)

    @F.udf("kept binary, n_removed bigint, n_spans bigint", useArrow=True)
    def cut(text, ranges):
        text = bytes(text or b"")
        gone = spans(ranges if ranges is not None else [], length)
        kept, at = [], 0
        for a, b in gone:
            kept.append(text[at:a])
            at = b
        return b"".join([*kept, text[at:]]), sum(b - a for a, b in gone), len(gone)

    plain = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    whole = F.struct(plain.alias("kept"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"))
    part = F.when(F.col("_ranges").isNull(), whole).otherwise(cut(plain, "_ranges"))
    return joined.withColumn("_cut", part).drop("_id", "_key", "_ranges", "_possible")


def remove_repeats(docs: DataFrame, length: int = 200, keep_first: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (the bytes left of the text), ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    Columns of ``docs`` with those names are replaced.
    """
    columns = {
        "kept": F.col("_cut.kept"),
        "n_bytes": F.octet_length(F.coalesce("text", F.lit(""))).cast("long"),
        "n_removed": F.col("_cut.n_removed"),
        "n_spans": F.col("_cut.n_spans"),
        "kept_sha256": F.sha2(F.col("_cut.kept"), 256),
    }
    return with_cut(docs, length, keep_first).withColumns(columns).drop("_cut")


def cut_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with every repeated passage but its first copy cut from ``text``.

    A character that a cut splits goes too.  ``n_chars``, where there is one,
    follows the new text; documents with nothing left are dropped, except those
    that had no text before.
    """

    @F.udf("string", useArrow=True)
    def readable(kept):
        return bytes(kept).decode("utf-8", "ignore")

    cut, removed = with_cut(docs, length, keep_first=True), F.col("_cut.n_removed")
    rest = cut.filter((removed == 0) | (F.octet_length("_cut.kept") > 0))
    rest = rest.withColumn("text", F.when(removed == 0, F.col("text")).otherwise(readable("_cut.kept")))
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.when(removed == 0, F.col("n_chars")).otherwise(F.length("text")).cast(dict(docs.dtypes)["n_chars"]))
    return rest.select(docs.columns)
