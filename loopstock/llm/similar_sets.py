"""Groups of documents whose word shingles have a Jaccard similarity of 0.8 or more.

An exact self-join by the pigeonhole principle.  Two sets of sizes a and b with
that similarity differ in at most (a + b) / 9 elements.  If shingles are hashed
into more segments than that, linked sets agree in at least one whole segment,
so it is enough to compare sets that share the contents of a segment.

* The number of segments follows the size of the sets, in bands; a set is also
  indexed in the next band when it can have partners there.
* Empty segments prove nothing and are not indexed.  A short set with too few
  other segments is indexed by its single shingles too: two such sets may agree
  in empty segments only, but linked sets share at least one shingle.
* A set has a few segments more than it needs.  It may leave out that many of
  its dearest ones, those whose contents most sets share (boilerplate).
* One-deletion neighbourhoods would halve the segments at five times the index
  entries each, so the cost never favours them at this similarity and length.

Documents with the same shingles are one node of the search from the start.
Every segment is led by the node whose contents most others share, and a node is
first compared with the leader it meets in most segments; groups of near copies
mostly collapse there.  Nodes still apart then meet one other node of each of
their segments, which takes one row a segment instead of one a pair.
Only what is apart even then is compared pairwise within its segments.  A parity
sketch of 1024 bits, which never exceeds the true difference, rules out most
pairs, and every link is confirmed on the full sets.

These links connect every group but are not all there are.  Two linked sets are
always in one group, so all links are counted there: groups are dealt into
blocks of sets, and each pair of blocks is compared as one product of matrices.
Pairs are counted where they are found and never become rows.

Shingles are runs of five words (a shorter text is one shingle), compared by
64-bit hashes.  Documents without words link with nothing.  Rows with equal
ids or texts are handled like any others; a null id counts as no id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopstock.llm.expressions import text_key
from loopstock.llm.hashing import SubstringHashes, mix
from loopstock.llm.unit_cache import in_batches
from loopstock.operators.graphs import connected_components
from loopstock.session import materialize

WORDS = 5
BATCH_BYTES = 1_000_000

#: Size bands grow by this factor.
BAND = 1.6
SKETCH_LONGS = 16

#: Up to so many keys are sent to every task, which saves a shuffle of texts or sets; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000

#: Elements of a block of sets that are compared with each other at once; a set counts as so many more, which bounds
#: the number of small ones.
BLOCK_ELEMENTS = 500_000
PER_SET = 500

#: How often nodes are compared with chosen nodes of their segments before all that are still apart are compared.
GUIDED_TURNS = 1

#: Columns of a matrix that are multiplied at once.
COLUMNS = 4096


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, sorted by text and hash: index of the text, and hash."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    ends = np.cumsum([len(t) + 1 for t in texts])
    space = (data == 32) | ((data >= 9) & (data <= 13))
    start = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    stop = np.flatnonzero(space & np.concatenate(([False], ~space[:-1])))
    word = SubstringHashes(data).of(start, stop)
    doc = np.searchsorted(ends, start, side="right")
    n = len(word)
    total = np.zeros(max(n - WORDS + 1, 0), np.uint64)
    for k in range(WORDS):
        total = mix(total + word[k : n - WORDS + 1 + k]) if n >= WORDS else total
    inside = doc[: len(total)] == doc[WORDS - 1 :] if n >= WORDS else np.zeros(0, bool)
    owner, value = doc[: len(total)][inside], total[inside]
    first, counts = np.unique(doc, return_index=True, return_counts=True)[1:]
    short = first[counts < WORDS]
    if len(short):
        whole = []
        for at in short.tolist():
            h = np.zeros(1, np.uint64)
            while True:
                h = mix(h + word[at : at + 1] + np.uint64(1))
                at += 1
                if at == n or doc[at] != doc[at - 1]:
                    break
            whole.append(h[0])
        owner, value = np.concatenate((owner, doc[short])), np.concatenate((value, np.array(whole, np.uint64)))
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.concatenate(([True], (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])))[: len(owner)]
    return owner[new], value[new]


def set_digests(owner: np.ndarray, value: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each text's set, and its size."""
    sums = np.zeros(n, np.uint64)
    np.add.at(sums, owner, mix(value + np.uint64(0x51)))
    size = np.bincount(owner, minlength=n)
    return mix(sums + size.astype(np.uint64)).view(np.int64), size


def most_different(size: int) -> int:
    """How many elements two linked sets of up to ``size`` elements can differ in."""
    return 2 * size // 9


def signatures(owner: np.ndarray, value: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index entries: text, key, and how many entries the text could do without in that band."""
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    band = np.floor(np.log(np.maximum(size, 1)) / math.log(BAND)).astype(np.int64)
    up = np.floor(np.log(np.maximum(size, 1) * 1.25 + 1e-9) / math.log(BAND)).astype(np.int64)
    for shift in (0, 1):
        mine = size >= 4 if shift == 0 else (size >= 4) & (up > band)
        for b in np.unique((band + shift)[mine]).tolist():
            chosen = mine & (band + shift == b)
            bound = most_different(math.ceil(BAND ** (b + 1)))
            segments = bound + 3 + bound // 4  # about a fifth of them stay empty in the smallest sets of a band
            member = np.flatnonzero(chosen[owner])
            text, element = owner[member], value[member]
            # The segment comes from the high bits, so elements sorted by hash are sorted by segment.
            segment = ((element >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
            edge = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (segment[1:] != segment[:-1]))))
            tag = np.uint64((b << 32) + 7)
            key = mix(np.add.reduceat(mix(element ^ tag), edge) + segment[edge] * np.uint64(0x9E3779B97F4A7C15) + tag)
            spare = np.bincount(text[edge], minlength=len(size)) - bound - 1
            out.append((text[edge], key, np.maximum(spare[text[edge]], 0)))
            few = spare[text] < 0
            out.append((text[few], mix(element[few] ^ np.uint64((b << 32) + 11)), np.zeros(int(few.sum()), np.int64)))
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return tuple(np.concatenate(column) for column in zip(*out))


def sketches(owner: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """Parity of each text's elements in 1024 cells, as 64-bit numbers."""
    cell = (value & np.uint64(64 * SKETCH_LONGS - 1)).astype(np.int64)
    odd = (np.bincount(owner * 64 * SKETCH_LONGS + cell, minlength=n * 64 * SKETCH_LONGS) & 1).astype(np.uint8)
    return np.packbits(odd.reshape(n, -1), axis=1).view(np.int64)


def over_sets(docs: DataFrame, make, schema: str) -> DataFrame:
    """Rows that ``make(ids, keys, owner, value, size, digest)`` returns for batches of documents."""

    def run(batches):
        for b in batches:
            # Texts are taken one by one, so a worker never holds a whole Arrow batch twice.
            rows = enumerate(text.as_py() for text in b.column(2))
            for some in in_batches(rows, lambda row: len(row[1] or b""), BATCH_BYTES):
                owner, value = shingle_sets([text or b"" for _, text in some])
                digest, size = set_digests(owner, value, len(some))
                part = b.slice(some[0][0], len(some))
                yield pa.RecordBatch.from_arrays(*make(part.column(0), part.column(1), owner, value, size, digest))

    rows = docs.select("doc_id", text_key().alias("text_key"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, schema)


def list_nodes(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_shingles, node`` of every document."""

    def make(ids, keys, owner, value, size, digest):
        return [ids, keys, pa.array(size), pa.array(digest)], ["doc_id", "text_key", "n_shingles", "node"]

    return over_sets(docs, make, f"doc_id {dict(docs.dtypes)['doc_id']}, text_key bigint, n_shingles bigint, node bigint")


def mark(node: Column) -> Column:
    """31 bits of a node, which stand for it in the index."""
    return node.bitwiseAND(0x7FFFFFFF)


def list_signatures(docs: DataFrame) -> DataFrame:
    """``key, holder``: the index entries of every document.

    ``holder`` packs the mark of the node with the number of entries that the
    node can do without in that band.
    """

    def make(ids, keys, owner, value, size, digest):
        once = np.zeros(len(digest), bool)
        once[np.unique(digest, return_index=True)[1]] = True
        text, key, spare = signatures(owner[once[owner]], value[once[owner]], np.where(once, size, 0))
        holder = ((digest[text] & 0x7FFFFFFF) << 8) | np.minimum(spare, 255)
        # 48 bits of the key are enough: keys that meet by chance only add pairs to look at.
        return [pa.array((key >> np.uint64(16)).view(np.int64)), pa.array(holder)], ["key", "holder"]

    return over_sets(docs, make, "key bigint, holder bigint")


def list_sets(docs: DataFrame) -> DataFrame:
    """``node, size, sketch, elements`` of every document."""

    def make(ids, keys, owner, value, size, digest):
        ends = np.cumsum(size).tolist()
        raw = value.tobytes()
        elements = [raw[8 * a : 8 * b] for a, b in zip([0, *ends[:-1]], ends)]
        sketch = pa.array(list(sketches(owner, value, len(size))), pa.list_(pa.int64()))
        return [pa.array(digest), pa.array(size), sketch, pa.array(elements, pa.binary())], ["node", "size", "sketch", "elements"]

    return over_sets(docs, make, "node bigint, size bigint, sketch array<bigint>, elements binary")


def may_link(a: str, b: str) -> Column:
    """False only for sets that differ too much, judged by sizes and sketches."""
    apart = sum(F.bit_count(F.col(f"{a}.sketch")[k].bitwiseXOR(F.col(f"{b}.sketch")[k])) for k in range(SKETCH_LONGS))
    return apart * 9 <= F.col(f"{a}.size") + F.col(f"{b}.size")


def few(keys: DataFrame) -> DataFrame:
    """``keys``, marked for a broadcast if their number allows it."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def confirm(pairs: DataFrame, sets: DataFrame, percent: int = 80) -> DataFrame:
    """The ``a, b`` pairs of nodes whose sets have at least ``percent`` similarity."""

    def check(batches):
        for b in batches:
            keep = []
            for left, right in zip(b.column(2).to_pylist(), b.column(3).to_pylist()):
                left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                common = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * common >= percent * (len(left) + len(right) - common))
            yield b.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    pairs = materialize(pairs, "likely-pairs")
    named = few(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    elements = sets.select("node", "elements").join(named, "node", "left_semi")
    both = pairs.join(elements.withColumnsRenamed({"node": "a", "elements": "left"}), "a").join(
        elements.withColumnsRenamed({"node": "b", "elements": "right"}), "b"
    )
    return both.select("a", "b", "left", "right").mapInArrow(check, "a bigint, b bigint")


def linked_sets(sets: list[np.ndarray], percent: int = 80) -> np.ndarray:
    """For all pairs of sets whether they have at least ``percent`` similarity; the diagonal means nothing."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    # Elements that the same sets hold become one column with their number as its weight.
    held_by = np.zeros(len(holders), np.uint64)
    np.add.at(held_by, column, mix(owner.astype(np.uint64) + np.uint64(1)))
    first, weight = np.unique(held_by, return_index=True, return_counts=True)[1:]
    first, weight = first[holders[first] > 1], weight[holders[first] > 1]
    place = np.full(len(holders), -1)
    place[first] = np.arange(len(first))
    place = place[column]
    shared = np.zeros((len(sets), len(sets)))
    for low in range(0, len(first), COLUMNS):
        some = (place >= low) & (place < low + COLUMNS)
        held = np.zeros((len(sets), min(COLUMNS, len(first) - low)))
        held[owner[some], place[some] - low] = 1
        shared += (held * weight[low : low + COLUMNS]) @ held.T
    return (100 + percent) * shared >= percent * (size[:, None] + size)


def count_links(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """``node, others``: how many documents have a different set that links with the node's.

    ``nodes`` has ``node, group, copies``, where ``copies`` is the number of documents with that set.
    """

    def by_pair(batches):
        held, size, pair = [], 0, None
        for b in batches:
            for row in zip(*[c.to_pylist() for c in b.columns]):
                if size >= BLOCK_ELEMENTS and row[:3] != pair:
                    yield held
                    held, size = [], 0
                pair = row[:3]
                held.append(row)
                size += len(row[6]) // 8 + PER_SET
        if held:
            yield held

    def count(batches):
        for held in by_pair(batches):
            group, low, high, block, node, copies = np.array([row[:6] for row in held], np.int64).T
            linked = linked_sets([np.frombuffer(row[6], np.uint64) for row in held])
            linked &= (group[:, None] == group) & (low[:, None] == low) & (high[:, None] == high)
            linked &= (low == high) | (block[:, None] != block)
            np.fill_diagonal(linked, False)
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(linked @ copies)], ["node", "others"])

    members = nodes.select("group", "node", "copies").join(sets.select("node", "size"), "node")
    blocks = members.groupBy("group").agg(
        F.ceil(F.sum(F.col("size") + PER_SET) / BLOCK_ELEMENTS).alias("blocks"), F.count(F.lit(1)).alias("nodes")
    )
    members = members.join(blocks.filter("nodes > 1"), "group").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    members = few(materialize(members.drop("size", "nodes"), "group-blocks"))
    pairs = (
        sets.select("node", "elements")
        .join(members, "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "elements")
    )
    pair = ["group", "low", "high"]
    counts = pairs.repartition(*pair).sortWithinPartitions(*pair).mapInArrow(count, "node bigint, others bigint")
    return counts.groupBy("node").agg(F.sum("others").alias("others"))


def connected(links: DataFrame) -> DataFrame:
    """``node, label`` of all nodes with links; those that links connect have the same label."""
    ends = links.select(F.col("a").cast("string").alias("src"), F.col("b").cast("string").alias("dst"))
    linked = ends.select(F.col("src").alias("id")).unionByName(ends.select(F.col("dst").alias("id"))).distinct()
    return connected_components(linked, ends).select(F.col("id").cast("long").alias("node"), F.col("component").cast("long").alias("label"))


def open_segments(entry: DataFrame, labels: DataFrame) -> DataFrame:
    """``key, node, kept, label`` of segments whose nodes are not all known to be connected.

    A node without a label is its own.
    """
    entry = entry.join(labels, "node", "left").select("key", "node", "kept", F.coalesce("label", "node").alias("label"))
    # Most segments are shared by nodes of one group only, which need no comparison.
    mixed = entry.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.max("kept").alias("any"))
    return entry.join(mixed.filter("low < high and any").select("key"), "key")


def near_guides(entry: DataFrame, turn: int) -> DataFrame:
    """``a, b``: nodes with those guides of their segments that they may link with.

    Every segment names one of its nodes by hash, so a node meets about as many
    guides as it has segments, however many other nodes are in them.  ``entry``
    has each node's size and sketch, so most that share no more than a common
    passage are told apart where they meet and make no pair.
    """
    by_chance = F.xxhash64("key", "node", F.lit(turn))
    guides = entry.groupBy("key").agg(F.max(F.struct(by_chance.alias("rank"), "node", "label", "size", "sketch")).alias("guide"))
    return (
        entry.alias("x")
        .join(guides, "key")
        .filter((F.col("label") != F.col("guide.label")) & may_link("x", "guide"))
        .select(F.col("node").alias("a"), F.col("guide.node").alias("b"))
        .distinct()
    )


def find_links(docs: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``a, b``: enough links between nodes to connect every group of similar sets; and the sets of all nodes with links."""
    # Entries of keys that two different nodes share. Sorting spills, so a common key costs no memory.
    same_key = Window.partitionBy("key")
    holder_mark = F.shiftright("holder", 8)
    shared = (
        list_signatures(docs)
        .withColumns({"low": F.min("holder").over(same_key), "high": F.max("holder").over(same_key)})
        .filter(F.shiftright("low", 8) < F.shiftright("high", 8))
        .select("key", holder_mark.alias("mark"), F.col("holder").bitwiseAND(255).alias("spare"))
        .distinct()
    )
    # Nodes that share a mark by chance are all taken; links are confirmed on the sets.
    marked = nodes.select("node", mark(F.col("node")).alias("mark")).distinct()
    held = shared.join(marked, "mark").select("key", "node", "spare", F.count(F.lit(1)).over(same_key).alias("holders"))
    held = materialize(held, "shared-segments")
    rows = nodes.groupBy("node", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("rows"))
    one_each = rows.groupBy("node").agg(F.min(F.struct("doc_id", "text_key", "rows")).alias("doc"))
    wanted = one_each.join(held.select("node").distinct(), "node").select(
        F.col("doc.doc_id").alias("_id"), F.col("doc.text_key").alias("_key"), F.col("doc.rows").alias("rows")
    )
    wanted = materialize(wanted, "shared-documents")

    def sets_of(keys: DataFrame) -> DataFrame:
        keys = few(keys)
        same = docs["doc_id"].eqNullSafe(keys["_id"]) & (text_key() == keys["_key"])
        return list_sets(docs.join(keys, same, "left_semi"))

    # Only rows that repeat both id and text give a set twice, so only their sets are shuffled to keep one.
    repeated = sets_of(wanted.filter("rows > 1")).dropDuplicates(["node"])
    sets = materialize(sets_of(wanted.filter("rows = 1")).unionByName(repeated), "shingle-sets")
    sizes = sets.select("node", "size", "sketch")

    # The node whose segments most others have is nearest to the middle of its group.
    central = held.groupBy("node").agg(F.sum("holders").alias("weight"))
    leaders = held.join(central, "node").groupBy("key").agg(F.max(F.struct("weight", "node"))["node"].alias("leader"))
    led = (
        held.join(leaders, "key")
        .filter("leader <> node")
        .groupBy("node", "leader")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("node")
        .agg(F.max(F.struct("n", "leader"))["leader"].alias("leader"))
    )
    near = (
        led.join(sizes.alias("x"), led["node"] == F.col("x.node"))
        .join(sizes.alias("y"), led["leader"] == F.col("y.node"))
        .filter(may_link("x", "y"))
        .select(led["node"].alias("a"), led["leader"].alias("b"))
    )
    first = materialize(confirm(near, sets), "leader-links")

    dearest = F.row_number().over(
        Window.partitionBy("node", "spare").orderBy(F.col("holders").desc(), "key")
    )
    kept = held.select("key", "node", (dearest > F.col("spare")).alias("kept"))
    links = first
    entry = materialize(open_segments(kept, connected(links)), "open-segments")
    for turn in range(GUIDED_TURNS):
        near = near_guides(entry.join(sizes, "node"), turn)
        links = links.unionByName(materialize(confirm(near, sets), "guide-links"))
        entry = materialize(open_segments(entry.drop("label"), connected(links)), "open-segments")
    entry = entry.join(sizes, "node")
    rest = (
        entry.alias("x")
        .join(entry.alias("y"), F.col("x.key") == F.col("y.key"))
        .filter("x.node < y.node and x.label <> y.label and (x.kept or y.kept)")
        .filter(may_link("x", "y"))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .distinct()
    )
    return links.unionByName(materialize(confirm(rest, sets), "pair-links")), sets


def with_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with ``group``, which all sets connected by links share; null for documents without words."""
    groups = connected(links).withColumnRenamed("label", "group")
    group = F.when(F.col("n_shingles") > 0, F.coalesce("group", "node"))
    return nodes.join(groups, "node", "left").withColumn("group", group)


def group_similar(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, n_links`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included.  ``n_links`` is the number of other rows that the
    document itself links with.
    """
    nodes = materialize(list_nodes(docs), "shingle-nodes")
    links, sets = find_links(docs, nodes)
    grouped = with_groups(nodes, links).filter("n_shingles > 0")
    lowest = grouped.groupBy("node", "group").agg(F.min("doc_id").alias("lowest"), F.count(F.lit(1)).alias("copies"))
    lowest = materialize(lowest, "grouped-nodes")
    per_group = lowest.groupBy("group").agg(F.min("lowest").alias("component_id"))
    n_links = F.col("copies") - 1 + F.coalesce("others", F.lit(0))
    named = lowest.join(per_group, "group").join(count_links(lowest, sets), "node", "left")
    named = named.select("node", "component_id", n_links.alias("n_links"))
    return nodes.join(named, "node", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
    )


def keep_one_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` per group of similar documents: the one with the smallest id, then text.

    Rows without an id come last.  A document without words is a group of its
    own; rows that repeat both its id and its text are the same document.
    """
    nodes = materialize(list_nodes(docs), "shingle-nodes")
    rows = nodes.groupBy("node", "n_shingles", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("rows"))
    wordless = F.when(F.col("n_shingles") == 0, F.struct("doc_id", "text_key"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "rows")
    first = with_groups(rows, find_links(docs, nodes)[0]).groupBy("group", wordless.alias("wordless")).agg(F.min(order).alias("first"))
    first = first.select(F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key"), F.col("first.rows").alias("rows"))
    first = materialize(first, "first-documents")

    def rows_of(keys: DataFrame) -> DataFrame:
        return docs.join(keys, docs["doc_id"].eqNullSafe(keys["_id"]) & (text_key() == keys["_key"]), "left_semi")

    # Only rows that repeat both id and text are shuffled to keep one.
    repeated = rows_of(first.filter("rows > 1")).withColumn("_key", text_key()).dropDuplicates(["doc_id", "_key"]).drop("_key")
    return rows_of(first.filter("rows = 1")).unionByName(repeated)
