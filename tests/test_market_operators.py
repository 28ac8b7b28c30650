"""As-of joins, coverage ranking and component matching against small independent versions, on made-up rows."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest

from loopstock.operators import asof, coverage, reuse


def test_latest_value_on_or_before(spark):
    rng = random.Random(1)
    day = dt.date(2025, 1, 1)
    history = [(rng.choice("ab"), day + dt.timedelta(rng.randint(10, 60)), rng.choice([None, 1.0, 2.0, 3.0])) for _ in range(30)]
    facts = [(n, rng.choice(["a", "b", "c", None]), rng.choice([None, day + dt.timedelta(rng.randint(0, 90))])) for n in range(200)]
    got = asof.latest_on_or_before(
        spark.createDataFrame(facts, "n int, key string, at date"),
        spark.createDataFrame(history * 2, "key string, since date, rate double"),
        "key", "at", "since", "rate",
    )
    expected = {}
    for n, key, at in facts:
        known = [(since, rate) for k, since, rate in history if rate is not None and k == key and at and since <= at]
        expected[n] = max(known)[1] if known else None
    assert {r.n: r.rate for r in got.collect()} == expected and got.count() == len(facts)


@pytest.mark.parametrize("pass_sets", [2, 12])
def test_rank_by_coverage(spark, monkeypatch, pass_sets):
    monkeypatch.setattr(coverage, "PASS_SETS", pass_sets)
    rng = random.Random(2)
    pairs = [(f"t{rng.randint(0, 14):02}", rng.randint(0, 10 + rng.randint(0, 150))) for _ in range(500)] + [("copy", 3), (None, 4), ("t00", None)]
    held = collections.defaultdict(set)
    for name, item in pairs:
        if name and item is not None:
            held[name].add(item)
    expected, seen, total = [], set(), len(set().union(*held.values()))
    while len(expected) < len(held):
        name = min(held.keys() - {e[1] for e in expected}, key=lambda x: (-len(held[x] - seen), x))
        new = len(held[name] - seen)
        seen |= held[name]
        expected.append((len(expected) + 1, name, len(held[name]), new, len(seen) / total))
    table = spark.createDataFrame(pairs + pairs[:99], "name string, item int")
    assert [tuple(r) for r in coverage.rank_by_coverage(table, "name", "item").orderBy("rank").collect()] == expected
    assert coverage.rank_by_coverage(table.limit(0), "name", "item").count() == 0


def most_served(claims, units) -> int:
    """Size of a maximum matching, by augmenting paths; ``units`` are (listing, sku, component)."""
    owner: dict[int, int] = {}

    def place(c: int, seen: set[int]) -> bool:
        for u, (_, sku, component) in enumerate(units):
            if component == claims[c][2] and sku != claims[c][1] and u not in seen:
                seen.add(u)
                if u not in owner or place(owner[u], seen):
                    owner[u] = c
                    return True
        return False

    return sum(place(c, set()) for c in range(len(claims)))


def test_component_matching_is_maximal(spark):
    rng = random.Random(3)
    claims, listings, parts = [], [], []
    for world in range(40):
        skus = [f"w{world}s{n}" for n in range(rng.randint(1, 4))]
        weights = [rng.random() ** 3 + 0.01 for _ in skus]
        parts += [(sku, f"w{world}c{c}", rng.choice([0, 1, 1, 2, 3])) for sku in skus for c in range(2)]
        for _ in range(rng.randint(0, 14)):
            claims.append((len(claims), rng.choices(skus + ["unlisted"], weights + [0.1])[0], f"w{world}c{rng.randint(0, 1)}"))
        for _ in range(rng.randint(0, 6)):
            listings.append((f"l{len(listings)}", rng.choices(skus, weights[::-1])[0]))
    offered = collections.Counter()
    for listing, sku in listings:
        offered.update({(listing, sku, component): n for s, component, n in parts if s == sku and n})
    got = reuse.match_reusable_components(
        spark.createDataFrame(claims, "claim_id bigint, sku string, component_id string"),
        spark.createDataFrame(listings, "listing_key string, sku string"),
        spark.createDataFrame(parts, "sku string, component_id string, quantity int"),
    ).collect()
    assert sorted((r.claim_id, r.sku, r.component_id) for r in got) == claims
    served = [r for r in got if r.donor_listing_key]
    used = collections.Counter((r.donor_listing_key, r.donor_sku, r.component_id) for r in served)
    assert all(r.donor_sku != r.sku for r in served) and all(n <= offered[u] for u, n in used.items())
    by_component = collections.Counter(r.component_id for r in served)
    for component in {c[2] for c in claims}:
        own = [c for c in claims if c[2] == component]
        assert by_component[component] == most_served(own, [u for u in offered.elements() if u[2] == component]), component


def test_reuse_matching_works_its_inputs_out_once(spark):
    rows = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    claims = spark.createDataFrame([(1, "A", "c"), (2, "B", "c"), (3, "A", "c")], "claim_id bigint, sku string, component_id string")
    listings = spark.createDataFrame([("x", "A"), ("y", "B")], "listing_key string, sku string")
    parts = spark.createDataFrame([("A", "c", 1), ("B", "c", 2)], "sku string, component_id string, quantity int")
    claims, listings = (df.mapInArrow(counted, df.schema) for df in (claims, listings))
    found = reuse.match_reusable_components(claims, listings, parts).filter("donor_sku IS NOT NULL").collect()
    assert len(found) == 3 and all(r["sku"] != r["donor_sku"] for r in found)
    assert rows.value == 5
