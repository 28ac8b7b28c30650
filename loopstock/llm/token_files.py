"""Token-id files: word-aligned binary output of a tokenized corpus.

A corpus is written as a folder of files in ascending id order.  A file is a
sequence of frames, each ending with a newline byte as a guard:

* 4 bytes ``TOK8``, then four little-endian 32-bit numbers: rows in the frame,
  token ids, 64-bit words, and bytes of the key block;
* the key block: the rows' ids as JSON;
* one 32-bit offset per row and one more: where each row's ids start in the frame;
* the words: Simple-8b.  The top 4 bits of a word select how many ids it packs
  and how wide they are; selector 0 is an escape, after which the next word
  holds one id in full.

A reader decodes a frame selector by selector with array operations, and finds
any row by its offset without touching the others.

Spark writes the frames with its text writer, so any file system that Spark
can write to will do, and reads them back as binary files.  A null text has no
ids of its own.  Rows with a null id sort first; rows that share an id are
neighbours in no particular order, each with its own ids.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopstock.llm.unit_cache import UnitCache, in_batches, kept_by_worker
from loopstock.session import materialize, run_folder

#: (ids in a word, bits of each) for selectors 1 to 15; 60 bits are available.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
MAGIC = b"TOK8"
HEAD = "<4s4I"


def pack(values: np.ndarray) -> np.ndarray:
    """Simple-8b words of unsigned numbers, each word holding as many as fit."""
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64)
    # For every position the layout with most values that fits them from there on.
    layout = np.full(n, -1, np.int8)
    for k in range(len(LAYOUTS) - 1, -1, -1):
        count, bits = LAYOUTS[k]
        narrow = np.flatnonzero(values < 1 << bits) if bits < 8 * values.dtype.itemsize else np.arange(n)
        if len(narrow) >= count:
            first, last = narrow[: len(narrow) - count + 1], narrow[count - 1 :]
            layout[first[last - first == count - 1]] = k
    step = np.array([count for count, _ in LAYOUTS] + [1])[layout].tolist()
    at, starts = 0, []
    while at < n:
        starts.append(at)
        at += step[at]
    starts = np.array(starts)
    chosen = layout[starts]
    escaped = chosen < 0
    where = np.arange(len(starts)) + np.cumsum(escaped) - escaped
    out = np.zeros(len(starts) + int(escaped.sum()), np.uint64)
    out[where[escaped] + 1] = values[starts[escaped]]
    for k in np.unique(chosen[~escaped]).tolist():
        count, bits = LAYOUTS[k]
        mine = starts[chosen == k]
        word = np.full(len(mine), (k + 1) << 60, np.uint64)
        for j in range(count):
            word |= values[mine + j].astype(np.uint64) << np.uint64(j * bits)
        out[where[chosen == k]] = word
    return out


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that :func:`pack` put into ``words``."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    if len(words) and (selectors == 0).any():
        # A full word follows an escape and may look like anything, so walk the escapes in order.
        is_full, after = np.zeros(len(words), bool), -1
        for at in np.flatnonzero(selectors == 0).tolist():
            if at > after:
                after = at + 1
                is_full[after] = True
    else:
        is_full = np.zeros(len(words), bool)
    counts = np.array([0] + [count for count, _ in LAYOUTS] + [0])[selectors]
    counts[is_full] = 1
    ends = np.cumsum(counts)
    out = np.zeros(n, np.uint64)
    out[(ends - 1)[is_full]] = words[is_full]
    for k, (count, bits) in enumerate(LAYOUTS):
        mine = (selectors == k + 1) & ~is_full
        at, word = (ends - count)[mine], words[mine]
        for j in range(count):
            out[at + j] = (word >> np.uint64(j * bits)) & np.uint64((1 << bits) - 1)
    return out


def frame(keys: list, rows: list[np.ndarray]) -> bytes:
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype("<u4")
    words = pack(np.concatenate(rows)).astype("<u8")
    names = json.dumps(keys).encode()
    return struct.pack(HEAD, MAGIC, len(rows), int(offsets[-1]), len(words), len(names)) + names + offsets.tobytes() + words.tobytes()


def read_frames(content: bytes) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Keys, row offsets and ids of each frame of a file."""
    at = 0
    while at < len(content):
        magic, n_rows, n_ids, n_words, n_names = struct.unpack_from(HEAD, content, at)
        if magic != MAGIC:
            raise ValueError(f"no frame at byte {at}")
        at += struct.calcsize(HEAD)
        keys = json.loads(content[at : at + n_names])
        at += n_names
        offsets = np.frombuffer(content, "<u4", n_rows + 1, at)
        at += 4 * (n_rows + 1)
        ids = unpack(np.frombuffer(content, "<u8", n_words, at), n_ids)
        at += 8 * n_words + 1
        yield keys, offsets, ids


class WordTokenizer:
    """Ids of the parts between white space, for a tokenizer that drops white space and lower-cases.

    A run of letters is one word to the tokenizer and ends with the only token
    that carries the word-end mark, so many such words are encoded in one call
    and cut apart after those tokens.
    """

    def __init__(self, tokenizer_json: str, word_end: str = "</w>"):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(word_end)]] = True
        self.cache = UnitCache(self.encode_units)

    def encode_each(self, parts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        for at in range(0, len(words), 1000):
            some = words[at : at + 1000]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
            raw = ids.tobytes()
            yield from (raw[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True))

    def encode_units(self, units: list[str]) -> list[bytes]:
        stems = [unit.rstrip(".,") for unit in units]
        words = list({stem for stem in stems if stem.isascii() and stem.isalpha() or is_latin_word(stem)})
        known = dict(zip(words, self.encode_words(words), strict=True))
        tails = {unit[len(stem) :] for unit, stem in zip(units, stems) if stem in known}
        others = [unit for unit, stem in zip(units, stems) if stem not in known]
        rest = dict(zip([*tails, *others], self.encode_each([*tails, *others]), strict=True))
        return [known[stem] + rest[unit[len(stem) :]] if stem in known else rest[unit] for unit, stem in zip(units, stems)]


def is_latin_word(text: str) -> bool:
    """True for letters of Latin-1 only, which upper and lower case and compose in one way."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return text.isalpha()


def split_units(text: str | None) -> list[str]:
    """The parts between spaces and line feeds, in lower case where that is the same everywhere."""
    text = text or ""
    try:
        text.encode("latin-1")
        text = text.lower()
    except UnicodeEncodeError:
        pass
    return text.replace("\n", " ").split(" ")


def tokenize(rows: Iterator[tuple], tokenizer_json: str, end_id: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids of each text followed by ``end_id``, in batches."""
    tokenizer = kept_by_worker(f"words_{zlib.crc32(tokenizer_json.encode())}", lambda: WordTokenizer(tokenizer_json))
    end = np.array([end_id], "<u4").tobytes()
    for batch in in_batches(rows, lambda row: len(row[1] or "")):
        encoded = tokenizer.cache.encode([split_units(text) for _, text in batch])
        yield [key for key, _ in batch], [np.frombuffer(ids + end, "<u4") for ids in encoded]


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Tokenize ``docs`` and write them to ``path`` in ascending order of ``key``, a file per range."""
    spark = docs.sparkSession
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(key, text).repartitionByRange(files, key).sortWithinPartitions(key)

    def frames(batches):
        rows = (pair for b in batches for pair in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        for keys, ids in tokenize(rows, tokenizer_json, end_id):
            yield pa.record_batch([pa.array([frame(keys, ids)], pa.binary())], ["frame"])

    written = ordered.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string").alias("value"))
    written.write.option("lineSep", "\n").text(path)


def read_token_index(docs_type: str, spark, path: str) -> DataFrame:
    """Where each row's ids stand in the corpus: ``doc_id, start, n_tokens, ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """

    def index(batches):
        for b in batches:
            for name, content in zip(b.column(0).to_pylist(), b.column(1)):
                before = 0
                for keys, offsets, ids in read_frames(content.as_py()):
                    raw, ends = ids.astype("<u4").tobytes(), offsets.tolist()
                    yield pa.RecordBatch.from_pydict(
                        {
                            "file": [name] * len(keys),
                            "doc_id": pa.array(keys, schema.field("doc_id").type),
                            "before": [before + a for a in ends[:-1]],
                            "n_tokens": [b - a for a, b in zip(ends, ends[1:])],
                            "ids_crc32": [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends, ends[1:])],
                        },
                        schema,
                    )
                    before += ends[-1]

    arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[docs_type]
    schema = pa.schema([("file", pa.string()), ("doc_id", arrow), ("before", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    rows = files.mapInArrow(index, f"file string, doc_id {docs_type}, before bigint, n_tokens bigint, ids_crc32 bigint")
    rows = materialize(rows, "token-index")
    # One row per file: the ids of all earlier files. File names ascend with the ranges.
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    earlier = totals.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("earlier"))
    return rows.join(earlier, "file").select("doc_id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def tokenize_corpus(docs: DataFrame, tokenizer_json: str, end_id: int = 1) -> DataFrame:
    """Write ``docs`` as token files under the shared folder and return their index as read back."""
    path = run_folder(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_json, end_id)
    return read_token_index(dict(docs.dtypes)["doc_id"], docs.sparkSession, path)
