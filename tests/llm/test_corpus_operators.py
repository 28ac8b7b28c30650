"""Every text operator against a brute-force version or an exact round trip, on made-up rows.

The rows hold null and empty texts, ties, repeated rows, very long words and a
column whose name clashes with a result.
"""

from __future__ import annotations

import collections
import math
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from loopstock.llm import (
    byte_network,
    context_trees,
    decontamination,
    quality_rules,
    repeated_passages,
    sentence_pieces,
    similar_sets,
    token_counts,
    token_files,
    warc,
)
from loopstock.llm.unit_cache import UnitCache

SCHEMA = "doc_id bigint, text string, kept string, n_chars int"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["ba", "ko", "ri", "tu", "é", "Ne"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    passage, base = sentence(rng, 80), sentence(rng, 120)
    near = base.split()
    near[60] = "changed"
    out = [None, "", " \n ", "one two", "one two", base, base, " ".join(near), "x" * 5000, "na " * 400, "# $ % " * 30 + base[:90]]
    out += [f"{sentence(rng, 40)}\n{passage}\n{sentence(rng, 30)}" for _ in range(3)]
    return out + [sentence(rng, rng.randint(1, 200)) for _ in range(25)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_quality_counts(docs, texts, nothing):
    for row in quality_rules.report(docs).collect():
        w = words(row.text)
        triples = list(zip(w, w[1:], w[2:]))
        n = collections.Counter(triples)
        covered = {i + k for i, t in enumerate(triples) if n[t] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
    kept = {row.doc_id for row in quality_rules.keep_good(docs).collect()}
    assert 5 in kept and not kept & {0, 1, 2, 3, 9, 10}
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.keep_good(nothing).count() == 0


def test_similar_groups(docs, texts, nothing):
    sets = []
    for t in texts:
        w = words(lower(t))
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(sets)))
    for _ in group:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.group_similar(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(sets))}
    assert {r.doc_id for r in similar_sets.keep_one_each(docs).collect()} == set(group)
    assert similar_sets.group_similar(nothing).count() == 0


def test_sets_that_only_share_a_segment_are_not_paired(spark):
    # Of four sets with a common segment only the last two are much alike.
    sketches = [[0] * 16, [-1] * 16, [0x0F0F] * 16, [0x0F0F] * 15 + [0x0F0E]]
    rows = [(1, i, i, True, 50, sketch) for i, sketch in enumerate(sketches)]
    entry = spark.createDataFrame(rows, "key bigint, node bigint, label bigint, kept boolean, size bigint, sketch array<bigint>")
    pairs = {(r.a, r.b) for turn in range(6) for r in similar_sets.near_guides(entry, turn).collect()}
    assert pairs and pairs <= {(2, 3), (3, 2)}


@pytest.mark.parametrize("block", [similar_sets.BLOCK_ELEMENTS, 2500])
def test_every_link_counts(spark, monkeypatch, block):
    monkeypatch.setattr(similar_sets, "BLOCK_ELEMENTS", block)
    rng = random.Random(9)
    rows = []
    for _ in range(3):
        base = sentence(rng, 150).split()
        for i in range(12):
            near = list(base)
            for at in rng.sample(range(150), i % 5):
                near[at] = f"changed{i}"
            rows += [" ".join(near)] * (1 + i % 3)
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(words, map(lower, rows))]
    links = [sum(100 * len(a & b) >= 80 * len(a | b) for b in sets) - 1 for a in sets]
    assert len(set(links)) > 3
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string").repartition(3)
    assert {r.doc_id: r.n_links for r in similar_sets.group_similar(docs).collect()} == dict(enumerate(links))


def test_one_row_per_group_when_ids_are_missing_or_shared(spark):
    rng = random.Random(8)
    a, b, c, d, e = (sentence(rng, 60) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (9, e), (9, e), (None, e), (3, ""), (3, ""), (4, None)]
    kept = similar_sets.keep_one_each(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()
    expected = [(None, a), (None, b), (7, c), (7, d), (9, e), (3, ""), (4, None)]
    assert collections.Counter(map(tuple, kept)) == collections.Counter(expected)


@pytest.mark.parametrize("keep_first", [False, True])
def test_common_phrase_is_split_over_tasks(spark, monkeypatch, keep_first):
    monkeypatch.setattr(repeated_passages, "ANCHOR_BYTES", 20_000)
    held = []
    match_runs = repeated_passages.match_runs

    def watched(runs, *rest):
        held.append(runs.groupBy("anchor").agg({"bytes": "count"}).agg({"count(bytes)": "max"}).first()[0] or 0)
        return match_runs(runs, *rest)

    monkeypatch.setattr(repeated_passages, "match_runs", watched)
    rng = random.Random(4)
    phrase, passage = sentence(rng, 25)[:120], sentence(rng, 80)[:230]
    rows = [f"{sentence(rng, 50)} {passage if i % 9 == 0 else phrase} {sentence(rng, 50)}" for i in range(300)]
    rows += [phrase * 9, f"{sentence(rng, 50)} {phrase * 4}"]
    test_repeated_passages(spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(rows)], SCHEMA), rows, spark.createDataFrame([], SCHEMA), keep_first)
    assert max(held) < 100


def test_texts_without_wanted_runs_are_left_out(spark):
    texts = spark.range(50).selectExpr("id AS doc_id", "id * 7 AS text_key", "'x' AS text")
    wanted = texts.filter("doc_id IN (3, 8)").drop("text")
    assert {r.doc_id for r in repeated_passages.texts_with(texts, wanted).collect()} == {3, 8}


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_passages(docs, texts, nothing, keep_first):
    data = [(t or "").encode() for t in texts]
    first: dict[bytes, tuple[int, int]] = {}
    count: collections.Counter = collections.Counter()
    for d, b in enumerate(data):
        for i in range(len(b) - 199):
            first.setdefault(b[i : i + 200], (d, i))
            count[b[i : i + 200]] += 1
    for row in repeated_passages.remove_repeats(docs, keep_first=keep_first).collect():
        b = data[row.doc_id]
        gone = bytearray(len(b))
        for i in range(len(b) - 199):
            s = b[i : i + 200]
            if first[s] != (row.doc_id, i) if keep_first else count[s] > 1:
                gone[i : i + 200] = b"\1" * 200
        assert bytes(row.kept) == bytes(x for x, g in zip(b, gone) if not g)
        assert row.n_removed == sum(gone)
    assert repeated_passages.remove_repeats(nothing).count() == 0
    assert {r.kept for r in repeated_passages.cut_repeats(docs).collect()} == {"clash"}


def test_decontamination(spark, docs, texts, nothing):
    passage = " ".join(re.findall(r"\w+", texts[11])[45:60])
    items = spark.createDataFrame([(1, passage.upper()), (2, "one, two!"), (3, None), (4, "never seen words")], "item_id int, text string")
    hits = {r.doc_id: (r.n_hit, r["items"]) for r in decontamination.contamination(docs, items).collect()}
    assert hits[3] == hits[4] == (2, ["2"])
    clean = {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()}
    assert clean == set(range(len(texts))) - set(hits)
    moved = spark.createDataFrame([(7, "alpha beta gap gamma")], "doc_id bigint, text string")
    wanted = spark.createDataFrame([(1, "beta alpha gamma")], "item_id int, text string")
    assert decontamination.find_passages(moved, wanted, 3).count() == 0
    assert decontamination.find_passages(moved, wanted, 3, slack=2).count() > 0
    assert decontamination.drop_contaminated(nothing, items).count() == 0


def test_warc_round_trip(spark, tmp_path):
    shared = "<p>\r\n\r\nWARC/1.1\r\n</p>" * 10
    html = [None, "", "a", "a", shared, shared, shared + "é", shared]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://x/{i}", h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    warc.write_archive(pages, str(tmp_path / "a"), "2025-01-01T00:00:00Z")
    records = warc.read_archive(spark, str(tmp_path / "a"))
    found = {r.page_id: r for r in warc.restore(records, "payload").collect()}
    assert {i: bytes(r.payload).decode() for i, r in found.items()} == {i: h or "" for i, h in enumerate(html)}
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {5: 4, 7: 4}


@pytest.mark.parametrize("top", [1, 2, 50, 49408, 2**40, 2**64 - 1])
def test_packed_numbers_round_trip(top):
    for n in (0, 1, 61, 5000):
        values = np.array([random.Random(n).randint(0, top) for _ in range(n)], np.uint64)
        assert (token_files.unpack(token_files.pack(values), n) == values).all()


def test_token_files(docs, texts, nothing):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    expected, start = {}, 0
    for i, t in enumerate(texts):
        n = len(Tokenizer.from_str(content).encode(t or "", add_special_tokens=False).ids) + 1 if i < 14 else None
        expected[i] = n
    for row in sorted(token_files.tokenize_corpus(docs, content).collect(), key=lambda r: r.doc_id):
        assert row.start == start and expected[row.doc_id] in (None, row.n_tokens)
        start += row.n_tokens
    assert token_files.tokenize_corpus(nothing, content).count() == 0


def test_sentence_pieces(docs, texts):
    import sentencepiece

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = sentence_pieces.encode_texts(docs, model)
    for row in sentence_pieces.decode_ids(encoded, model).collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == reference.encode(text) and row.text == text


@pytest.fixture(scope="module")
def piece_model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_pieces_of_unusual_characters_and_spaces(piece_model):
    import sentencepiece

    # Made up for the test.
    texts = ["", " ", "\n", "a\0b \0", "\n\n  two  spaces \n end  ", "\u2581mark \u2581", "\U0001f600\U0001f680x \u0e01\u4e2d\u6587", "ab" * 90 + "\U0001f680 z", "\tq\r\n"]
    known = sentence_pieces.PieceEncoder(piece_model)
    expected = sentencepiece.SentencePieceProcessor(model_proto=piece_model).encode(texts)
    assert known.encode(pa.array([None, *texts])[1:]).to_pylist() == expected
    assert known.encode(pa.array([None, texts[4], None])).to_pylist() == [[], expected[4], []]
    assert known.encode(pa.array([], pa.string())).to_pylist() == []


def test_encoding_new_words_takes_little_memory(piece_model):
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("etaoinshr", k=rng.randint(3, 12))) for _ in range(1000)) for _ in range(100)]
    known = sentence_pieces.PieceEncoder(piece_model)
    tracemalloc.start()
    try:
        known.encode(pa.array(texts))
        assert tracemalloc.get_traced_memory()[1] < 40 * sum(map(len, texts))
    finally:
        tracemalloc.stop()


def test_frequent_words_stay_known():
    seen = []

    def lengths(words):
        seen.extend(words.to_pylist())
        return pa.array([[len(w)] for w in words.to_pylist()], pa.list_(pa.int32()))

    known = sentence_pieces.KnownWords(lengths, most=4)
    for words in (["the", "a"], ["the", "bcd", "the"], ["efgh"], ["ij", "kl"], ["the"]):
        assert known.encode(pa.array(words)).to_pylist() == [[len(w)] for w in words]
    assert seen.count("the") == 1 and len(known.words) <= 4


def test_full_cache_keeps_the_units_in_use():
    seen = []
    cache = UnitCache(lambda units: [seen.append(unit) or unit.encode() for unit in units], most=3)
    assert cache.encode([["a", "b", "a"]]) == [b"aba"]
    assert cache.encode([["a", "c", "d"]]) == [b"acd"] and cache.encode([["b"], []]) == [b"b", b""]
    assert collections.Counter(seen) == {"a": 1, "b": 2, "c": 1, "d": 1}


def test_token_counts(docs, texts):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = token_counts.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    reference = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    reference.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    for row in token_counts.count_tokens(docs, pieces).collect():
        assert row.n_tokens == len(reference.encode(texts[row.doc_id] or "").ids)


def test_context_trees(docs, texts, nothing):
    from pyspark.sql import functions as F

    held = F.col("doc_id") % 3 == 0
    tokens = [[*words(lower(t)), ""] for t in texts]
    known = collections.Counter(w for i, t in enumerate(tokens) if i % 3 for w in t)
    n = sum(known.values())
    for row in context_trees.score_texts(docs, held).collect():
        own = tokens[row.doc_id]
        base = sum(math.log10((known[w] + 1) / (n + len(known) + 1)) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(known[w] > 0 for w in own), n)
        assert row.base_score == pytest.approx(base) and row.score <= 0
    assert context_trees.score_texts(nothing, held).count() == 0


def test_byte_network_learns():
    rng = random.Random(3)
    good = [sentence(rng, 60).encode() for _ in range(60)]
    bad = [b"".join(w + b"## " for w in t.split()) for t in good]
    network = byte_network.ByteNetwork()
    network.train([[t[:256], t[256:]] for t in good[:40] + bad[:40]], np.array([1] * 40 + [0] * 40), steps=120)
    right = [network.score(t) > 0.5 for t in good[40:]] + [network.score(t) < 0.5 for t in bad[40:]]
    assert np.mean(right) >= 0.9 and 0 <= network.score(b"") <= 1


def test_every_byte_of_a_text_is_scored():
    network = byte_network.ByteNetwork()
    assert len({network.score(t) for t in (b"", b"a", b"abc", b"#######", b"abcdefgh", b"abcdefghi", b"abcdefghj")}) == 7
    long = b"word " * 10_000
    assert network.score(long) != network.score(long + b"#")


def test_network_trains_on_all_parts_of_long_texts(spark):
    from pyspark.sql import functions as F

    rng = random.Random(6)
    short, long = sentence(rng, 300), "".join(f"{i:07} " for i in range(40_000))
    rows = spark.createDataFrame([(0, short), (1, long), (2, None)], "doc_id int, text string")
    pieces = {r.doc_id: [bytes(p) for p in r.p] for r in rows.select("doc_id", byte_network.pieces_of(F.col("text")).alias("p")).collect()}
    data, at = short.encode(), 0
    for piece in pieces[0]:
        start = data.index(piece)
        assert start <= at
        at = start + len(piece)
    assert at == len(data) and pieces[2] == [b""]
    starts = [long.encode().index(piece) for piece in pieces[1]]
    assert [start * 32 // len(long) for start in starts] == list(range(32))


def test_network_on_tables(spark, docs, texts, nothing):
    labels = spark.createDataFrame([(i, int("#" not in (t or "#"))) for i, t in enumerate(texts)] * 2, "doc_id bigint, quality int")
    network = byte_network.train_on(docs.withColumn("score", docs["kept"]), labels, "quality")
    scores = {r.doc_id: r.score for r in byte_network.score_texts(docs, network).collect()}
    assert scores.keys() == set(range(len(texts))) and scores[10] < 0.3 < scores[15]
    assert byte_network.score_texts(nothing, byte_network.train_on(nothing, labels, "quality")).count() == 0
