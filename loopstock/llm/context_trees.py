"""Log-likelihood of texts under a context-tree-weighted byte model of the corpus.

Each byte is eight binary decisions.  Each decision has a tree of contexts, the
0 to 4 bytes before it; a context estimates the decision from its counts
(Krichevsky-Trofimov), and every node mixes its own estimate with that of its
longer contexts, weighted by how well either explains the training texts.  A
context never seen leaves the estimate to the shorter one.

The model is never gathered in one place.  Documents are dealt into blocks.  A
block lists its distinct byte strings and words with their training counts;
these are summed over all blocks, the trees below each pair of last bytes are
weighted in one group, and each block gets back the probabilities and
counts of just what it holds.  Only the trees' tops (contexts of 0 and 1
bytes) are shared with all tasks: at most 257 contexts of 255 decisions.

A-Z count as lower case.  A text starts after four line feeds.  Null texts are
empty and have a log-probability of 0.  Rows that repeat are each trained on
and each scored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from loopstock.llm.expressions import text_key
from loopstock.llm.hashing import SubstringHashes
from loopstock.llm.unit_cache import in_batches
from loopstock.session import materialize

#: Bytes of text in a block, about.
BLOCK_BYTES = 16_000_000
BATCH_BYTES = 2_000_000
DEPTH = 4

#: Groups that the pairs of last bytes are dealt into; one group for each pair would cost more than its work.
PARTS = 256


def lowered(texts: list[bytes], gap: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array, each after ``gap``, with the index of the text of each byte."""
    data = np.frombuffer(b"".join(gap + t for t in texts), np.uint8)
    data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    return data, np.repeat(np.arange(len(texts)), [len(t) + len(gap) for t in texts])


def byte_strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text and packed last five bytes at every byte of the texts, the newest lowest."""
    data, owner = lowered(texts, b"\n" * DEPTH)
    wide = data.astype(np.int64)
    packed = np.zeros(max(len(data) - DEPTH, 0), np.int64)
    for k in range(DEPTH + 1):
        packed = (packed << 8) | wide[k : len(data) - DEPTH + k]
    inside = owner[DEPTH:] == owner[: len(packed)]
    return owner[DEPTH:][inside], packed[inside]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every word."""
    data, owner = lowered([t + b"\n" for t in texts], b"")
    space = (data == 32) | ((data >= 9) & (data <= 13))
    start = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    stop = np.flatnonzero(space & np.concatenate(([False], ~space[:-1])))
    return owner[start], SubstringHashes(data).of(start, stop).view(np.int64)


def tally(kind, texts: list[bytes], train: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of ``kind`` in the texts and how often each stands in those to train on."""
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for some in in_batches(zip(texts, train.tolist()), lambda row: len(row[0]), BATCH_BYTES):
        owner, found = kind([text for text, _ in some])
        found, where = np.unique(np.concatenate((keys, found)), return_inverse=True)
        weight = np.concatenate((counts, np.array([t for _, t in some], np.int64)[owner]))
        keys, counts = found, np.bincount(where, weight, len(found)).astype(np.int64)
    return keys, counts


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural log of the gamma function for x > 0 (Stirling's series after a shift by 8)."""
    shift = np.ones_like(x)
    for k in range(8):
        shift = shift * (x + k)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(shift)


def log_evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that a Krichevsky-Trofimov estimator gives to such counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - math.log(math.pi)


class Level:
    """Decisions of all contexts of one length: keys ``context * 256 + decision``, counts and weighted evidence."""

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: Level | None):
        self.keys, where = np.unique(keys, return_inverse=True)
        self.zeros = np.bincount(where, zeros, len(self.keys))
        self.ones = np.bincount(where, ones, len(self.keys))
        own = log_evidence(self.zeros, self.ones)
        if below is None:
            self.weighted, self.share = own, np.ones(len(own))
        else:
            # A longer context drops its oldest byte, which is its highest, to become one of these.
            longer = np.searchsorted(self.keys, below.shorter)
            children = np.bincount(longer, below.weighted, len(self.keys))
            self.weighted = np.logaddexp(own, children) - math.log(2)
            self.share = np.exp(own - math.log(2) - self.weighted)

    def shorten(self, length: int) -> Level:
        """Notes the keys that these contexts have one level up."""
        self.shorter = self.keys & ((1 << (8 * length)) - 1)
        return self

    def mix(self, keys: np.ndarray, bit: np.ndarray, longer: np.ndarray) -> np.ndarray:
        """Probability of ``bit``, given that of the longer contexts (not a number where those were never seen)."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[at] == keys) & (self.zeros[at] + self.ones[at] > 0)
        own = (np.where(bit, self.ones[at], self.zeros[at]) + 0.5) / (self.zeros[at] + self.ones[at] + 1)
        share = np.where(np.isnan(longer), 1.0, self.share[at])
        return np.where(known, share * own + (1 - share) * np.where(np.isnan(longer), 0, longer), np.nan)


def decisions(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context, decision and outcome of the eight decisions of each byte string."""
    byte = packed & 255
    place = np.arange(8)[:, None]
    return np.tile(packed >> 8, 8), ((1 << place) | (byte >> (8 - place))).ravel(), ((byte >> (7 - place)) & 1).ravel()


def levels(packed: np.ndarray, count: np.ndarray, shortest: int) -> list[Level]:
    """Levels of contexts from ``DEPTH`` bytes down to ``shortest``."""
    context, decision, bit = decisions(packed)
    count = np.tile(count, 8).astype(float)
    out: list[Level] = []
    for length in range(DEPTH, shortest - 1, -1):
        keys = ((context & ((1 << (8 * length)) - 1)) << 8) | decision
        below = out[-1].shorten(length + 1) if out else None
        out.append(Level(keys, count * (1 - bit), count * bit, below))
    return out


def tops(strings: DataFrame) -> tuple[Level, Level]:
    """Levels of contexts of 1 and 0 bytes, from the weighted evidence of those of 2 bytes."""

    def evidence(table: pa.Table) -> pa.Table:
        level = levels(table["key"].to_numpy(), table["n"].to_numpy(), 2)[-1]
        return pa.table({"key": level.keys, "zeros": level.zeros, "ones": level.ones, "weighted": level.weighted})

    # At most 65,536 contexts of 255 decisions, summed to 256 contexts before they reach the driver.
    pairs = strings.groupBy("part").applyInArrow(evidence, "key bigint, zeros double, ones double, weighted double")
    rows = (
        pairs.groupBy(F.col("key").bitwiseAND(0xFFFF).alias("key"))
        .agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("weighted"))
        .toArrow()
    )
    below = Level(np.zeros(0, np.int64), np.zeros(0), np.zeros(0), None)
    below.shorter, below.weighted = rows["key"].to_numpy(), rows["weighted"].to_numpy()
    one = Level(rows["key"].to_numpy(), rows["zeros"].to_numpy(), rows["ones"].to_numpy(), below)
    return one, Level(one.keys & 255, one.zeros, one.ones, one.shorten(1))


def string_scores(strings: DataFrame, top: tuple[Level, Level]) -> DataFrame:
    """``key, log10_p`` of the last byte of each string given those before it."""

    def score(table: pa.Table) -> pa.Table:
        packed = table["key"].to_numpy()
        context, decision, bit = decisions(packed)
        p = np.full(len(context), np.nan)
        for length, level in zip(range(DEPTH, -1, -1), [*levels(packed, table["n"].to_numpy(), 2), *top]):
            p = level.mix(((context & ((1 << (8 * length)) - 1)) << 8) | decision, bit, p) if len(level.keys) else p
        p = np.where(np.isnan(p), 0.5, p)
        return pa.table({"key": packed, "log10_p": np.log10(p).reshape(8, -1).sum(axis=0)})

    return strings.groupBy("part").applyInArrow(score, "key bigint, log10_p double")


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores every row of ``docs`` after learning from the rows that are not ``held_out``.

    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``;
    the last is the log10 probability of the text under the model, and
    ``base_score`` that of its words, by their smoothed frequency alone.
    """
    rows = docs.select("doc_id", held_out.alias("held_out"), F.coalesce("text", F.lit("")).cast("binary").alias("text"), text_key().alias("k"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = rows.select("doc_id", "held_out", "text", F.pmod(F.xxhash64("doc_id", "k"), F.lit(size // BLOCK_BYTES + 1)).alias("block"))

    def count(table: pa.Table) -> pa.Table:
        texts = table["text"].to_pylist()
        train = ~table["held_out"].to_numpy(zero_copy_only=False).astype(bool)
        found = [tally(kind, texts, train) for kind in (byte_strings, word_hashes)]
        n = [len(keys) for keys, _ in found]
        return pa.table(
            {
                "block": np.full(sum(n), table["block"][0].as_py()),
                "is_word": np.repeat([False, True], n),
                "key": np.concatenate([keys for keys, _ in found]),
                "n": np.concatenate([counts for _, counts in found]),
            }
        )

    held = materialize(blocks.groupBy("block").applyInArrow(count, "block bigint, is_word boolean, key bigint, n bigint"), "block-counts")
    strings = held.filter("not is_word").groupBy("key").agg(F.sum("n").alias("n"))
    strings = materialize(strings.withColumn("part", F.pmod(F.xxhash64(F.shiftright("key", 8).bitwiseAND(0xFFFF)), F.lit(PARTS))), "byte-strings")
    scores = string_scores(strings, tops(strings))
    back = held.filter("not is_word").join(scores, "key").select("block", "is_word", "key", F.col("log10_p").alias("value"))

    # A block knows its own counts, so it gets back only those that other blocks add to.
    same = Window.partitionBy("key")
    seen = Observation()
    words = (
        held.filter("is_word")
        .withColumns({"total": F.sum("n").over(same), "first": F.min("block").over(same)})
        .observe(seen, F.sum("n").alias("words"), F.count_if(F.expr("total > 0 and block = first")).alias("distinct"))
        .filter("total <> n")
        .select("block", "is_word", "key", F.col("total").cast("double").alias("value"))
    )
    words = materialize(words, "word-counts")
    n_docs = rows.filter(~F.col("held_out")).count()
    # The end of a text is a token of its own.
    n_all, n_distinct = (seen.get["words"] or 0) + n_docs, seen.get["distinct"] + (n_docs > 0)
    floor = math.log10(n_all + n_distinct + 1)

    def score(texts_of: pa.Table, known: pa.Table) -> pa.Table:
        texts, values = texts_of["text"].to_pylist(), known["value"].to_numpy()
        if not texts:
            return pa.table({f.name: pa.array([], f.type) for f in out_schema})
        held_rows = texts_of["held_out"].to_numpy(zero_copy_only=False).astype(bool)
        is_word, key = known["is_word"].to_numpy(zero_copy_only=False).astype(bool), known["key"].to_numpy()
        order = np.argsort(key[~is_word])
        string_keys, string_values = key[~is_word][order], values[~is_word][order]
        word_keys, word_counts = tally(word_hashes, texts, ~held_rows)
        word_counts[np.searchsorted(word_keys, key[is_word])] = values[is_word].astype(np.int64)
        columns: list[list[np.ndarray]] = [[], [], [], []]
        for some in in_batches(((t,) for t in texts), lambda row: len(row[0]), BATCH_BYTES):
            part = [t for (t,) in some]
            owner, packed = byte_strings(part)
            total = np.bincount(owner, string_values[np.searchsorted(string_keys, packed)] if len(packed) else None, len(part))
            owner, found = word_hashes(part)
            c = word_counts[np.searchsorted(word_keys, found)] if len(found) else np.zeros(0, np.int64)
            columns[0].append(np.bincount(owner, minlength=len(part)) + 1)
            columns[1].append(np.bincount(owner, c > 0, len(part)).astype(np.int64) + (n_docs > 0))
            columns[2].append(np.bincount(owner, np.log10(c + 1) - floor, len(part)) + math.log10(n_docs + 1) - floor)
            columns[3].append(total.astype(float))
        n_tokens, n_known, base, model = map(np.concatenate, columns)
        train = np.full(len(texts), n_all)
        return pa.table([texts_of["doc_id"], texts_of["held_out"], *map(pa.array, (n_tokens, n_known, train, base, model))], schema=out_schema)

    id_type = dict(docs.dtypes)["doc_id"]
    out = f"doc_id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    arrow_id = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type]
    out_schema = pa.schema(
        [("doc_id", arrow_id), ("held_out", pa.bool_())]
        + [(name, pa.int64()) for name in ("n_tokens", "n_known", "train_tokens")]
        + [("base_score", pa.float64()), ("score", pa.float64())]
    )
    answers = back.unionByName(words)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, out)
