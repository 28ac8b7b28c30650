"""SentencePiece encoding and decoding over a suffix array of the new words.

The distinct words of a batch are joined into one string, whose suffixes are
sorted by as many characters as fit in a number.  A binary search per piece
then gives the range of suffixes that start with it, and longer pieces are
compared with what follows there.  That is every place a piece occurs.  These
occurrences are the edges of a graph over each word, and relaxing it gives the
word's pieces.

The public model is a byte-pair model, whose ids are not those of the path
with the highest total score.  So edges are relaxed in the model's own order:
of the edges that span two neighbouring symbols, the one with the best score
(leftmost on a tie) joins them, until none is left.  Symbols that are no piece
become byte pieces.

Spaces start the piece that follows and line feeds belong to no piece, so
words are encoded on their own and kept for later texts.  To encode, texts and ids
stay in Arrow columns and never become Python objects.  Encoding puts one
space before a text and decoding takes it away.  Decoding gives back the text,
except that the space mark itself (U+2581) comes back as a space.  Null and
empty texts have no ids, and no ids decode to an empty text.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loopstock.llm.unit_cache import kept_by_worker

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

#: Characters whose suffixes are sorted together.
SLICE_CHARS = 50_000

#: Bytes of text encoded together, and distinct words kept for later texts; both bound a worker's memory.
TEXT_BYTES, KEPT_WORDS = 1_000_000, 400_000

#: Longer words are relaxed one by one with a heap, shorter ones side by side.
LONG_WORD = 60

NONE = np.iinfo(np.int64).max


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of items whose sizes add up to about ``limit``."""
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    return zip(cuts, cuts[1:])


def packed(symbols: np.ndarray, bits: int, count: int) -> np.ndarray:
    """For every position ``count`` symbols from there in one number; nothing follows the last column."""
    padded = np.concatenate([symbols, np.zeros((*symbols.shape[:-1], count), np.int64)], axis=-1)
    key = np.zeros(symbols.shape, np.int64)
    for k in range(count):
        key = (key << bits) | padded[..., k : k + symbols.shape[-1]]
    return key


def joined(texts: pa.StringArray) -> tuple[np.ndarray, pa.Buffer]:
    """Where each text starts and ends in the bytes of all texts, and those bytes; ``texts`` is no slice."""
    _, bounds, data = texts.buffers()
    return np.frombuffer(bounds, np.int32)[: len(texts) + 1], data or pa.py_buffer(b"")


def words_of(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """The words of all texts, each with the spaces before it, and where those of each text start and end.

    Line feeds, and spaces that no word follows, count as words of their own.
    """
    marked = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
    bounds, data = joined(marked)
    text = np.frombuffer(data, np.uint8)[: bounds[-1]]
    space, line = text == ord(" "), text == ord("\n")
    first = line | space
    first[1:] &= line[1:] | ~space[:-1]
    first[1:] |= line[:-1]
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.append(np.flatnonzero(first), len(text)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), data)
    return words, np.searchsorted(starts, bounds)


class KnownWords:
    """Ids of the distinct words met so far; when they are too many, the half met in most calls stays.

    ``encode_words`` gives the ids of each new word; it gets words of like length together.
    """

    def __init__(self, encode_words: Callable[[pa.StringArray], pa.ListArray], most: int):
        self.encode_words, self.most = encode_words, most
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))
        self.calls = np.zeros(0, np.int32)

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of each of ``words``, which may repeat."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary
        at = np.full(len(distinct), -1, np.int32)
        found = pc.index_in(self.words, distinct).fill_null(-1).to_numpy(zero_copy_only=False)
        old = np.flatnonzero(found >= 0)
        at[found[old]] = old
        new = np.flatnonzero(at < 0)
        if len(new):
            new = new[np.argsort(pc.binary_length(distinct).to_numpy()[new], kind="stable")]
            at[new] = len(self.words) + np.arange(len(new))
            fresh = distinct.take(pa.array(new))
            self.words = pa.concat_arrays([self.words, fresh])
            self.ids = pa.concat_arrays([self.ids, self.encode_words(fresh)])
            self.calls = np.append(self.calls, np.zeros(len(new), np.int32))
        self.calls[at] += 1
        out = self.ids.take(pa.array(at[coded.indices.to_numpy()]))
        if len(self.words) > self.most:
            keep = np.sort(np.argsort(self.calls, kind="stable")[-(self.most // 2) :])
            self.words, self.ids, self.calls = self.words.take(pa.array(keep)), self.ids.take(pa.array(keep)), self.calls[keep]
        return out


def lists_of(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Consecutive ``values`` as lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), pa.array(values, pa.int32()))


class PieceEncoder:
    """Encodes and decodes with the pieces of a SentencePiece model, given as its serialized bytes."""

    def __init__(self, model: bytes):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        special = {i for i in ids if processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)}
        bytes_ids = {int(processor.id_to_piece(i)[3:5], 16): i for i in ids if processor.is_byte(i)}
        self.surface = [b"" if i in special else processor.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        self.byte_ids = np.zeros(256, np.int32)
        for value, i in bytes_ids.items():
            self.surface[i], self.byte_ids[value] = bytes([value]), i
        self.ids = np.array([i for i in ids if i not in special and not processor.is_byte(i)])
        pieces = [processor.id_to_piece(i) for i in self.ids.tolist()]
        self.score = [processor.get_score(i) for i in ids]
        self.rank = np.unique(-np.array(self.score), return_inverse=True)[1].astype(np.int64)
        self.length = np.array([len(p) for p in pieces])
        self.codes = np.zeros((len(pieces), self.length.max()), np.int32)
        for row, piece in zip(self.codes, pieces):
            row[: len(piece)] = code_points(piece)
        # Characters of pieces get numbers from 1 as texts bring them; all others stay 0.
        self.number, self.unseen = np.zeros(0x110000, np.int32), np.zeros(0x110000, bool)
        self.unseen[self.codes] = True
        self.unseen[0] = False
        self.number_characters(code_points(SPACE))
        self.known = KnownWords(self.encode_words, KEPT_WORDS)

    def number_characters(self, new: np.ndarray) -> None:
        """Number more characters, and order the pieces that have no others."""
        self.unseen[new] = False
        self.number[new] = self.number.max() + 1 + np.arange(len(new))
        longest = self.codes.shape[1]
        self.bits = int(self.number.max()).bit_length()
        self.width = min(62 // self.bits, longest)
        known = np.flatnonzero(~self.unseen[self.codes].any(axis=1))
        symbols = self.number[self.codes[known]]
        parts = [packed(symbols[:, at : at + self.width], self.bits, self.width)[:, 0] for at in range(0, longest, self.width)]
        order = np.argsort(parts[0], kind="stable")
        self.known_ids, self.known_length = self.ids[known[order]].astype(np.int32), self.length[known[order]]
        #: For each stretch of ``width`` characters of a piece, the numbers from ``low`` to below ``high`` begin with it.
        self.stretches = []
        for k, part in enumerate(parts):
            free = np.clip(self.width * (k + 1) - self.known_length, 0, self.width)
            self.stretches.append((part[order], part[order] + (np.int64(1) << (self.bits * free))))

    def occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and id of every occurrence of a piece in ``codes``."""
        new = codes[self.unseen[codes]]
        if len(new):
            self.number_characters(np.unique(new))
        keys = packed(self.number[codes], self.bits, self.width)
        suffixes = np.argsort(keys)
        low, high = (np.searchsorted(keys[suffixes], bound) for bound in self.stretches[0])
        count = high - low
        piece = np.repeat(np.arange(len(count), dtype=np.int32), count)
        start = suffixes[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
        keys = np.append(keys, np.zeros(self.codes.shape[1], np.int64))
        for k, (low, high) in enumerate(self.stretches[1:], 1):
            longer = np.flatnonzero(self.known_length[piece] > k * self.width)
            after, p = keys[start[longer] + k * self.width], piece[longer]
            other = longer[(after < low[p]) | (after >= high[p])]
            piece, start = np.delete(piece, other), np.delete(start, other)
        return start, self.known_length[piece], self.known_ids[piece]

    def relax_long(self, pieces: np.ndarray) -> np.ndarray:
        """Where the symbols of one word end, or 0; ``pieces[start, length]`` is the piece there or -1."""
        n, longest = len(pieces), pieces.shape[1] - 1
        end, before = list(range(1, n + 1)), list(range(-1, n))
        waiting = []

        def offer(left: int, right: int) -> None:
            length = end[right] - left
            piece = int(pieces[left, length]) if length <= longest else -1
            if piece >= 0:
                heapq.heappush(waiting, (-self.score[piece], left, right, end[right]))

        for left in range(n - 1):
            offer(left, left + 1)
        while waiting:
            _, left, right, stop = heapq.heappop(waiting)
            if end[left] != right or end[right] != stop:
                continue
            end[left], end[right] = stop, 0
            if stop < n:
                before[stop] = left
                offer(left, stop)
            if left:
                offer(before[left], left)
        return np.array(end)

    def relax(self, first: np.ndarray, last: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Joins symbols in all words at once, one pair a word and round.

        ``first`` and ``last`` bound each word.  Returns where the symbol that
        starts at a position ends; 0 where none starts.
        """
        n, longest = len(pieces), pieces.shape[1] - 1
        end, before = np.arange(1, n + 1), np.arange(-1, n - 1)

        def priority(left: np.ndarray, stop: np.ndarray) -> np.ndarray:
            length = stop - left
            piece = np.where(length <= longest, pieces[left, np.minimum(length, longest)], -1)
            return np.where(piece >= 0, self.rank[piece] * n + left, NONE)

        waiting = np.full(n, NONE)
        # Pairs inside one of the words: +1 where a word starts, -1 at its last symbol.
        inside = np.zeros(n + 1, np.int64)
        np.add.at(inside, first, 1)
        np.add.at(inside, last - 1, -1)
        left = np.flatnonzero(np.cumsum(inside) > 0)
        waiting[left] = priority(left, left + 2)
        while len(first):
            best = np.minimum.reduceat(waiting, np.stack([first, last], 1).ravel())[::2]
            live = best < NONE
            first, last, best = first[live], last[live], best[live]
            left = best % n
            right = end[left]
            stop = end[right]
            end[left], end[right], waiting[right] = stop, 0, NONE
            more = stop < last
            before[stop[more]] = left[more]
            waiting[left] = NONE
            waiting[left[more]] = priority(left[more], end[stop[more]])
            more = left > first
            waiting[before[left[more]]] = priority(before[left[more]], stop[more])
        return end

    def encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of each word."""
        sizes = pc.utf8_length(words).to_numpy()
        return pa.concat_arrays([self.encode_slice(words[i:j], sizes[i:j]) for i, j in ranges(sizes, SLICE_CHARS)])

    def encode_slice(self, words: pa.StringArray, sizes: np.ndarray) -> pa.ListArray:
        bounds, data = joined(pc.binary_join_element_wise(words, "", "\0"))
        codes = code_points(data[: bounds[-1]].to_pybytes().decode())
        start, length, piece = self.occurrences(np.where(codes == ord(" "), ord(SPACE), codes))
        pieces = np.full((len(codes), self.codes.shape[1] + 1), -1, np.int32)
        pieces[start, length] = piece
        last = np.cumsum(sizes + 1) - 1
        first = last - sizes
        short = sizes <= LONG_WORD
        end = self.relax(first[short], last[short], pieces)
        for i, j in zip(first[~short].tolist(), last[~short].tolist()):
            stops = self.relax_long(pieces[i:j])
            end[i:j] = np.where(stops, stops + i, 0)
        end[last] = 0
        starts = np.flatnonzero(end)
        ids = pieces[starts, np.minimum(end[starts] - starts, pieces.shape[1] - 1)]
        count = np.diff(np.searchsorted(starts, np.append(first, len(codes))))
        unknown = ids < 0
        if unknown.any():
            # Characters without a piece stand as their bytes.
            character = codes[starts[unknown]]
            n_bytes = np.ones(len(ids), np.int64)
            n_bytes[unknown] = 1 + (character > 0x7F) + (character > 0x7FF) + (character > 0xFFFF)
            count = np.diff(np.concatenate(([0], np.cumsum(n_bytes)))[np.concatenate(([0], np.cumsum(count)))])
            text = character.astype("<u4").tobytes().decode("utf-32-le").encode()
            ids, unknown = np.repeat(ids, n_bytes), np.repeat(unknown, n_bytes)
            ids[unknown] = self.byte_ids[np.frombuffer(text, np.uint8)]
        return lists_of(count, ids)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """The ids of each text; none for null."""
        words, bounds = words_of(texts.fill_null(""))
        ids = self.known.encode(words)
        ends = np.concatenate(([0], np.cumsum(pc.list_value_length(ids).to_numpy())))
        return lists_of(np.diff(ends[bounds]), ids.flatten())

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


def encoder(model: bytes) -> PieceEncoder:
    return kept_by_worker(f"sentence_pieces_{zlib.crc32(model)}", lambda: PieceEncoder(model))


def parts_of(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch``, about ``TEXT_BYTES`` of its last column at a time."""
    size = pc.binary_length(batch.column(batch.num_columns - 1)).fill_null(0).to_numpy(zero_copy_only=False)
    for i, j in ranges(size, TEXT_BYTES):
        yield batch.slice(i, j - i)


def encode_texts(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, token_ids`` for every row of ``docs``."""

    def encode(batches):
        for batch in batches:
            for b in parts_of(batch):
                yield pa.RecordBatch.from_arrays([b.column(0), encoder(model).encode(b.column(1))], ["key", "token_ids"])
                # Idle workers stay for later stages, so what Arrow has freed goes back to the system.
                pa.default_memory_pool().release_unused()

    found = docs.select(key, text).mapInArrow(encode, f"key {dict(docs.dtypes)[key]}, token_ids array<int>")
    return found.withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, model: bytes, key: str = "doc_id", ids: str = "token_ids") -> DataFrame:
    """``key, token_ids, text`` with the text that the ids stand for; null ids count as none."""

    def decode(batches):
        for b in batches:
            lists = b.column(1).fill_null([])
            bounds, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
            texts = [encoder(model).decode(values[i:j]) for i, j in zip(bounds.tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(texts, pa.string())], ["key", "token_ids", "text"])

    found = encoded.select(key, ids).mapInArrow(decode, f"key {dict(encoded.dtypes)[key]}, token_ids array<int>, text string")
    return found.withColumnRenamed("key", key)
