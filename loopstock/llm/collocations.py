"""Phrases whose words occur together far more often than apart, per language.

Every word of the corpus starts a suffix of its piece of text, cut after the
longest phrase length.  Equal suffixes are added up where they are read, then
routed by a hash of their two leading words, so all suffixes that can share a
phrase meet in one bucket and a frequent first word is spread by what follows
it.  Each bucket sorts its suffix pointers word by word with a three-way
quicksort: the size of a partition of equal words is the count of the phrase
that they spell, and partitions too small to hold a frequent phrase are given
up at once.  What is left, the frequent phrases with their counts, is small and
is scored with joins.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopstock.operators.matching import rank_within
from loopstock.session import materialize

#: Bytes of text whose suffixes share a bucket, on average.
BUCKET_BYTES = 6 << 20
#: Words whose suffixes are added up before they are handed on.
HELD_WORDS = 1_500_000
#: Longest piece of a text whose words are held as a list at once.
PIECE_BYTES = 1 << 20

#: Marks the end of a piece; this byte never occurs in UTF-8.
BREAK = b"\xff"
#: Byte by byte: A-Z to lower case, tabs to spaces, and the characters that end a piece to the mark.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else BREAK[0] if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))

SUFFIXES = "lang string, bucket bigint, words array<string>, suffixes array<int>, counts array<bigint>"


class Numbers(dict):
    """Numbers words in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class SuffixCounter:
    """Words of one language as numbers, and how often each suffix of theirs occurs."""

    def __init__(self, longest: int, buckets: int):
        self.longest, self.buckets = longest, buckets
        self.numbers = Numbers({BREAK: 0})
        self.held: list[np.ndarray] = []
        self.size = 0

    def add(self, text: bytes) -> None:
        """Read one whole text."""
        text, start = text.translate(WORD_BYTES).replace(BREAK, b" " + BREAK + b" "), 0
        while start < len(text):
            end = text.find(b" ", start + PIECE_BYTES)
            end = len(text) if end < 0 else end
            words = text[start:end].split()
            self.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
            start = end
        self.append(np.zeros(1, np.int32))

    def append(self, numbers: np.ndarray) -> None:
        self.held.append(numbers)
        self.size += len(numbers)

    def rows(self, lang: str) -> pa.RecordBatch:
        """The distinct suffixes with their counts, one row for each bucket that they go to.

        Single words are rows of their own, since their suffixes go to many
        buckets.  The empty suffix carries the number of all words.
        """
        stream, size = np.concatenate([*self.held, np.zeros(self.longest, np.int32)]), len(self.numbers)
        self.held.clear()
        starts = np.flatnonzero(stream[: -self.longest])
        columns = [stream[starts]]
        for ahead in range(1, self.longest):
            columns.append(np.where(columns[-1] > 0, stream[starts + ahead], 0))
        key, top = columns[0].astype(np.int64), size
        for column in columns[1:]:
            if top > 2**62 // size:
                key = np.unique(key, return_inverse=True)[1]
                top = int(key.max(initial=0)) + 1
            key, top = key * size + column, top * size
        order = np.argsort(key)
        begins = np.flatnonzero(np.diff(key[order], prepend=-1))
        first, counts = order[begins], np.diff(np.append(begins, len(order)))
        suffixes = np.stack([column[first] for column in columns], axis=1)
        del key, order, columns
        longer = suffixes[:, 1] > 0
        single = np.bincount(stream, minlength=size)
        single[0] = len(starts)
        alone = np.zeros((size, self.longest), np.int32)
        alone[:, 0] = np.arange(size)
        suffixes, counts = np.concatenate([suffixes[longer], alone]), np.concatenate([counts[longer], single])
        hashes = np.array([zlib.crc32(word) for word in self.numbers], np.uint64)
        mixed = (hashes[suffixes[:, 0]] * np.uint64(0x9E3779B97F4A7C15) + hashes[suffixes[:, 1]]) * np.uint64(0xC2B2AE3D27D4EB4F)
        bucket = ((mixed >> np.uint64(32)) % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket.astype(np.min_scalar_type(self.buckets)), kind="stable")
        suffixes, counts, bucket = suffixes[order], counts[order], bucket[order]
        present, begins = np.unique(bucket, return_index=True)
        ends = np.append(begins[1:], len(bucket))
        # Each row lists its own words, and its suffixes count along that list.
        used, local = np.unique(np.repeat(np.arange(len(present)), (ends - begins) * self.longest) * size + suffixes.ravel(), return_inverse=True)
        offsets = np.searchsorted(used, np.arange(len(present) + 1) * size)
        local = local - np.repeat(offsets[:-1], (ends - begins) * self.longest)
        names = pa.array([b"" if word == BREAK else word for word in self.numbers], pa.binary()).cast(pa.string())

        def lists(at: np.ndarray, values: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array(at, pa.int32()), values)

        bounds = np.append(begins, len(bucket))
        return pa.RecordBatch.from_arrays(
            [
                pa.array([lang] * len(present)),
                pa.array(present),
                lists(offsets, names.take(pa.array(used % size))),
                lists(bounds * self.longest, pa.array(local, pa.int32())),
                lists(bounds, pa.array(counts, pa.int64())),
            ],
            ["lang", "bucket", "words", "suffixes", "counts"],
        )


def equal_partitions(words: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Partitions of equal leading words whose counts add up to ``least`` or more, by a multikey quicksort.

    ``words`` holds one suffix per row.  Yields the depth (words that are equal,
    less one), one member of each partition and the partitions' totals.  All
    partitions of a depth are split in the same pass: each takes its middle
    member's word as pivot and falls into lower, equal and higher words.
    """
    pointers, part = np.arange(len(words)), np.zeros(len(words), np.int64)
    for depth in range(words.shape[1]):
        equal: list[tuple[np.ndarray, np.ndarray]] = []
        while len(pointers):
            begins = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            sizes = np.diff(np.append(begins, len(part)))
            totals = np.add.reduceat(counts[pointers], begins)
            frequent = np.repeat(totals >= least, sizes)
            if not frequent.all():
                pointers, part = pointers[frequent], part[frequent]
                continue
            keys = words[pointers, depth]
            pivots = np.repeat(keys[begins + sizes // 2], sizes)
            number = np.repeat(np.arange(len(begins)), sizes)
            same = keys == pivots
            equal.append((pointers[same], number[same]))
            rest = ~same
            side = number[rest] * 2 + (keys[rest] > pivots[rest])
            order = np.argsort(side, kind="stable")
            pointers, part = pointers[rest][order], side[order]
        # Partitions of one pass are numbered from 0; passes are told apart by an offset.
        done, shift = [], 0
        for _, number in equal:
            done.append(number + shift)
            shift += int(number[-1]) + 1 if len(number) else 0
        if not done:
            return
        pointers, part = np.concatenate([members for members, _ in equal]), np.concatenate(done)
        begins = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else part
        if not len(part):
            return
        totals = np.add.reduceat(counts[pointers], begins)
        yield depth, pointers[begins], totals


def frequent_phrases(docs: DataFrame, longest: int, least: int, text: str, lang: str) -> DataFrame:
    """``lang, words, n``: phrases of up to ``longest`` words that occur ``least`` times, and all words as an empty phrase."""
    filled = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    size = filled.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = math.ceil((size + 1) / BUCKET_BYTES)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, SuffixCounter] = {}
        for batch in batches:
            for of_lang, value in zip(batch["lang"].to_pylist(), batch["text"]):
                counters.setdefault(of_lang, SuffixCounter(longest, buckets)).add(value.as_py())
                if sum(counter.size for counter in counters.values()) > HELD_WORDS:
                    yield from (counter.rows(name) for name, counter in counters.items())
                    counters.clear()
        yield from (counter.rows(name) for name, counter in counters.items())

    def sort(bucket: pa.Table) -> pa.Table:
        listed = bucket["words"].combine_chunks()
        names = listed.flatten().dictionary_encode()
        shift = np.repeat(np.append(0, np.cumsum(listed.value_lengths().to_numpy())[:-1]), bucket["suffixes"].combine_chunks().value_lengths().to_numpy())
        numbers = names.indices.to_numpy()[bucket["suffixes"].combine_chunks().flatten().to_numpy() + shift].reshape(-1, longest)
        counts = bucket["counts"].combine_chunks().flatten().to_numpy()
        spelled = np.array(names.dictionary.to_pylist(), object)
        phrases: list[list[str]] = []
        found: list[int] = []
        if (none := np.flatnonzero(spelled == "")).size:
            every = numbers[:, 0] == none[0]
            if every.any():
                phrases.append([])
                found.append(int(counts[every].sum()))
            numbers, counts = numbers[~every], counts[~every]
        for depth, members, totals in equal_partitions(numbers, counts, least):
            if depth == 0:
                continue
            words = spelled[numbers[members, : depth + 1]]
            # A single word is spelled by a partition that ends after it.
            ended = words[:, depth] == ""
            wanted = (totals >= least) & (~ended | ((depth == 1) & ended))
            phrases += [[w for w in row if w] for row in words[wanted].tolist()]
            found += totals[wanted].tolist()
        name = bucket["lang"][0].as_py()
        return pa.table([pa.array([name] * len(found), pa.string()), pa.array(phrases, pa.list_(pa.string())), pa.array(found, pa.int64())], ["lang", "words", "n"])

    return filled.mapInArrow(read, SUFFIXES).groupBy("lang", "bucket").applyInArrow(sort, "lang string, words array<string>, n bigint")


def cut_score(a: Column, left: Column, right: Column, scale: int) -> Column:
    """``floor(scale * a * a / (left * right))``, exact beyond 64 bits."""

    def wide(n: Column) -> Column:
        return n.cast("decimal(15,0)")

    return F.call_function("div", wide(a) * wide(a) * F.lit(scale).cast("decimal(7,0)"), wide(left) * wide(right))


def collocations(
    docs: DataFrame,
    longest: int = 3,
    least: int = 10,
    top: int = 2000,
    scale: int = 1_000_000,
    absorbed_percent: int = 50,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of every language by how much their parts belong together.

    Words are separated by spaces and tabs (A-Z lower-cased); phrases never
    cross ``. , ; : ! ?`` or a line end.  A phrase that occurs ``a`` times and
    is cut into parts that occur ``l`` and ``r`` times scores ``floor(scale * a
    * a / (l * r))``; its lowest-scoring cut counts, the earliest on a tie.  A
    phrase is left out when a longer one holds it and occurs at least
    ``absorbed_percent`` % as often.

    Returns ``lang, rank, phrase, a, l, r, n, score`` with ``n`` all words of
    the language, ordered by score, then ``a``, then phrase.

    Null texts count as empty, null languages as ``und``; rows that repeat
    count each; texts of any length are read whole; other columns play no part.
    An empty table gives no rows.
    """
    counts = materialize(frequent_phrases(docs, longest, least, text, lang), "phrase-counts")
    candidates = counts.filter(F.size("words") >= 2).withColumnRenamed("n", "a")
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")
    parts = candidates.select("lang", "words", "a", cut).select(
        "*", F.slice("words", 1, F.col("cut")).alias("left"), F.slice("words", F.col("cut") + 1, F.size("words")).alias("right")
    )
    scored = (
        parts.join(counts.select("lang", F.col("words").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("words").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .withColumn("score", cut_score(F.col("a"), F.col("l"), F.col("r"), scale))
        .groupBy("lang", "words", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
    )
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.size("words") - 1),
            lambda n: F.transform(F.sequence(F.lit(1), F.size("words") - n + 1), lambda start: F.slice("words", start, n)),
        )
    )
    held = (
        candidates.filter(F.size("words") > 2)
        .select("lang", F.explode(inner).alias("words"), "a")
        .groupBy("lang", "words")
        .agg(F.max("a").alias("longer"))
    )
    absorbed = F.coalesce(F.col("longer") * 100 >= F.col("a") * absorbed_percent, F.lit(False))
    totals = counts.filter(F.size("words") == 0).groupBy("lang").agg(F.sum("n").alias("n"))
    left = scored.join(held, ["lang", "words"], "left").filter(~absorbed).select(
        "lang", F.array_join("words", " ").alias("phrase"), "a", "lowest.l", "lowest.r", "lowest.score"
    )
    ranked = rank_within(left, ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase")], top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
