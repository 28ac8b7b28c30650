"""Encode texts unit by unit, each distinct unit once.

A tokenizer that never joins pieces across certain boundaries gives the same
ids for a unit wherever it stands.  Text repeats its words, so a worker
encodes each distinct unit once and then only looks up bytes.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterable, Iterator

#: Distinct units kept before the cache drops those that the latest texts lack; bounds a worker's memory.
MAX_UNITS = 1_000_000

#: Characters of text whose new units are encoded together.
BATCH_CHARS = 4_000_000


def kept_by_worker(name: str, make: Callable[[], object]) -> object:
    """An object that a Python worker makes once and keeps for its later tasks.

    Functions sent by value get new module globals in every task; this keeps
    the object in the process instead.
    """
    store = sys.modules.setdefault("_loopstock_worker", types.ModuleType("_loopstock_worker"))
    if not hasattr(store, name):
        setattr(store, name, make())
    return getattr(store, name)


class UnitCache:
    """Maps units to the little-endian 32-bit ids of their tokens.

    ``encode_units`` takes a list of distinct units and returns those bytes for each.
    """

    def __init__(self, encode_units: Callable[[list[str]], Iterable[bytes]], most: int = MAX_UNITS):
        self.encode_units, self.most = encode_units, most
        self.ids: dict[str, bytes] = {}

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of each text, given as its units in order."""
        units = set().union(*texts)
        new = list(units.difference(self.ids))
        if len(self.ids) + len(new) > self.most:
            self.ids = {unit: self.ids[unit] for unit in units.intersection(self.ids)}
        self.ids.update(zip(new, self.encode_units(new), strict=True))
        find = self.ids.__getitem__
        return [b"".join(map(find, units)) for units in texts]


def in_batches(rows: Iterable[tuple], size: Callable[[tuple], int], limit: int = BATCH_CHARS) -> Iterator[list[tuple]]:
    """Consecutive rows whose sizes add up to about ``limit``; a larger row comes alone or last."""
    batch, total = [], 0
    for row in rows:
        batch.append(row)
        total += size(row)
        if total >= limit:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch
