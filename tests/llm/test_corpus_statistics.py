"""Source divergence, phrase mining and neighbour search against brute-force versions, on made-up rows."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from loopstock.llm import collocations, pivot_index, source_divergence

WORDS = ["ba", "Ba", "ko-ri", "été", "no", "NO", "x9", "tu", "ça", "\x1cz", "mi", "so"]
BREAKS = [" "] * 12 + ["  ", "\t", ". ", "\n", ",", "!?", "\r\n"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n bigint, term string, rank int"


def rows() -> list[tuple[str | None, str | None, str | None]]:
    rng = random.Random(11)

    def text(n: int) -> str:
        return "".join(rng.choice(WORDS[: rng.choice([3, 12])]) + rng.choice(BREAKS) for _ in range(n))

    groups = [("en", "a")] * 20 + [("en", "b"), ("en", "é"), ("en", None), ("de", "a"), ("de", "b"), (None, "a"), ("fr", "a"), ("fr", "b")]
    out = [(text(rng.randint(0, 120)), *rng.choice(groups)) for _ in range(150)]
    out += [(None, "en", "a"), ("", "en", "only empty"), ("12 34", "it", "a"), (None, None, None), (text(5000), "en", "b")]
    return out + [("ba ko-ri été. " * 40, "en", "copies")] * 12


@pytest.fixture(scope="module")
def docs(spark):
    made = [(i, *row, 7, "clash", 1) for i, row in enumerate(rows())]
    return spark.createDataFrame(made, SCHEMA).repartition(5).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def divergences(least: int) -> set[tuple]:
    counts, holding, out = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter), set()
    for text, lang, source in rows():
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts[lang or "", source or ""].update(found)
        holding[lang or ""].update(set(found))
    for lang, docs in holding.items():
        kept = [t for t, n in docs.items() if n >= least]
        groups = {source: c for (of, source), c in counts.items() if of == lang}
        share = {
            source: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}
            for source, c in [*groups.items(), ("whole", sum(groups.values(), collections.Counter()))]
        }
        for source, c in groups.items():
            pairs = [(-sum(abs(share[source][t] - share[o][t]) for t in kept), o.encode()) for o in groups if o != source]
            terms = [(share["whole"][t] - share[source][t], t.encode()) for t in kept if c[t] and share[source][t] > share["whole"][t]]
            for part, items in (("pair", pairs), ("term", sorted(terms)[:50])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(items), 1)}
    return out


@pytest.mark.parametrize("blocks", [(64, 4096, 400_000, 1 << 20), (2, 3, 20, 30)])
def test_source_divergence(docs, nothing, monkeypatch, blocks):
    for name, size in zip(("GROUP_BLOCK", "TERM_BLOCK", "HELD_WORDS", "PIECE_BYTES"), blocks):
        monkeypatch.setattr(source_divergence, name, size)
    for least in (8, 1000):
        found = [tuple(r) for r in source_divergence.source_divergence(docs, least).collect()]
        assert len(found) == len(set(found)) and set(found) == divergences(least)
    assert source_divergence.source_divergence(nothing).count() == 0


def test_shares_are_exact_beyond_64_bits(spark):
    n, total, vocabulary = 10**14 + 3, 9 * 10**14 + 7, 12345
    row = spark.range(1).select(F.lit(n).alias("n"), F.lit(total).alias("t"), F.lit(vocabulary).alias("v"))
    share = row.select(source_divergence.scaled_share(F.col("n"), F.col("t"), F.col("v"), 5, 10**9)).first()[0]
    assert share == 1 + 10**9 * (n + 5) // (total + 5 * vocabulary)
    score = row.select(collocations.cut_score(F.col("n"), F.col("t"), F.col("t") - 1, 10**6)).first()[0]
    assert score == 10**6 * n * n // (total * (total - 1))


def phrases(longest: int, least: int, top: int) -> set[tuple]:
    counts, words, out = collections.defaultdict(collections.Counter), collections.Counter(), set()
    for text, lang, _ in rows():
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(w[i : i + n]) for i in range(len(w) - n + 1))
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        absorbed = {
            p[i : i + n] for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 50 * c[p[i : i + n]]
        }
        scored = []
        for p in frequent.keys() - absorbed:
            score, cut = min((10**6 * c[p] ** 2 // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -c[p], " ".join(p).encode(), c[p[:cut]], c[p[cut:]]))
        out |= {(lang, rank, p.decode(), -a, left, right, words[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)}
    return out


@pytest.mark.parametrize("limits", [(16 << 20, 4_000_000, 1 << 20), (200, 50, 30)])
def test_collocations(docs, nothing, monkeypatch, limits):
    for name, size in zip(("BUCKET_BYTES", "HELD_WORDS", "PIECE_BYTES"), limits):
        monkeypatch.setattr(collocations, name, size)
    for longest, least, top in ((3, 10, 2000), (5, 3, 40)):
        found = [tuple(r) for r in collocations.collocations(docs, longest, least, top).collect()]
        assert len(found) == len(set(found)) and set(found) == phrases(longest, least, top)
    assert collocations.collocations(nothing).count() == 0


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    made = (centres[rng.integers(0, 30, 1500)] + rng.normal(size=(1500, 16)) * 0.4).astype(np.float32)
    made[100:400] = made[100]
    vectors = [(i, [float(x) for x in v], "clash", 2) for i, v in enumerate(made)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [float("inf")] + [1.0] * 15]
    vectors += [(2000 + 20 * i, v, "clash", 2) for i, v in enumerate(odd)] + [(None, [1.0] * 16, "clash", 2), (3000, [2.0, 1.0], "short", 2)]
    table = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>, score string, rank int").repartition(4)
    is_query = F.col("vec_id") % 20 == 0
    found = collections.defaultdict(list)
    for row in pivot_index.nearest_neighbours(table, is_query).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.rank, row.vec_id, row.score))
    ids = np.array([*range(1500), 3000])
    exact = np.vstack([made, np.append(np.float32([2, 1]), np.zeros(14, np.float32))]).astype(np.float64)
    assert set(found) == {i for i in ids if i % 20 == 0}
    hits = 0
    for query, rows in found.items():
        scores = (exact * exact[ids == query]).sum(axis=1)
        assert [r for r, _, _ in rows] == list(range(1, 21))
        assert all(s == scores[ids == i][0] for _, i, s in rows) and query not in {i for _, i, _ in rows}
        assert [(-s, i) for _, i, s in rows] == sorted((-s, i) for _, i, s in rows)
        best = [ids[i] for i in np.lexsort((ids, -scores)) if ids[i] != query][:20]
        hits += len({i for _, i, _ in rows} & set(best))
    assert hits >= 0.9 * 20 * len(found)
    few = pivot_index.nearest_neighbours(table.filter("vec_id < 5"), is_query).orderBy("rank").collect()
    assert [r.query_id for r in few] == [0] * 4 and {r.vec_id for r in few} == {1, 2, 3, 4}
    assert pivot_index.nearest_neighbours(table.filter("vec_id < 0"), is_query).count() == 0
