"""Token counts of texts under a unigram vocabulary, without building the tokens.

A unigram tokenizer cuts each word into the pieces with the highest total
score.  An Aho-Corasick automaton lists every vocabulary piece that occurs in
a word in one pass; a dynamic programme over those matches then carries only
the best score and the number of pieces up to each position.  Ties are broken
as the tokenizer does: a later-found path must score strictly more, and paths
are found in order of where their last piece starts.

Spaces mark word starts and are part of the piece that follows.  A character
that no piece covers costs ten less than the worst piece and counts as its
UTF-8 bytes.  Null and empty texts have no tokens.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from loopstock.llm.unit_cache import MAX_UNITS, kept_by_worker

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


class PieceCounter:
    """Score and number of pieces of words; ``pieces`` are (text, score) pairs."""

    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for text, score in pieces:
            if text:
                self.automaton.add_word(text, (len(text), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - 10.0
        self.seen: dict[str, tuple[float, int]] = {"": (0.0, 0)}

    def segment(self, word: str) -> tuple[float, int]:
        """Best total score of ``word`` and the number of pieces that reach it."""
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        single = set()
        for end, (length, score) in self.automaton.iter(word):
            ending[end].append((end + 1 - length, score))
            if length == 1:
                single.add(end)
        best: list[tuple[float, int] | None] = [(0.0, 0)] + [None] * len(word)
        for end, matches in enumerate(ending):
            top = None
            for start, score in sorted(matches):
                before = best[start]
                if top is None or before[0] + score > top[0]:
                    top = (before[0] + score, before[1] + 1)
            if end not in single:
                before = best[end]
                if top is None or before[0] + self.unknown > top[0]:
                    top = (before[0] + self.unknown, before[1] + len(word[end].encode("utf-8", "surrogatepass")))
            best[end + 1] = top
        return best[-1]

    def count(self, text: str | None) -> tuple[float, int]:
        """Total score and number of pieces of a whole text."""
        if not text:
            return 0.0, 0
        marked = text.replace(" ", SPACE)
        words = marked.split(SPACE)
        if marked[0] == SPACE:
            words = words[1:]
        seen, score, n = self.seen, 0.0, 0
        for word in words:
            found = seen.get(word)
            if found is None or not word:
                found = self.segment(SPACE + word)
                if word:
                    if len(seen) >= MAX_UNITS:
                        seen.clear()
                    seen[word] = found
            score += found[0]
            n += found[1]
        return score, n


def vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_tokens, score`` of every row of ``docs``; rows that repeat are counted each."""
    name = f"pieces_{hash(tuple(pieces))}"
    key_type = dict(docs.dtypes)[key]

    def count(batches):
        counter = kept_by_worker(name, lambda: PieceCounter(pieces))
        for b in batches:
            found = [counter.count(value.as_py()) for value in b.column(1)]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([n for _, n in found], pa.int64()), pa.array([score for score, _ in found], pa.float64())],
                ["key", "n_tokens", "score"],
            )

    counted = docs.select(key, text).mapInArrow(count, f"key {key_type}, n_tokens bigint, score double")
    return counted.withColumnRenamed("key", key)
