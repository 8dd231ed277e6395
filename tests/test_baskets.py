"""Parts ordered together, against plain counting over small made-up orders."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from conftest import bag, rows_of
from starline.plans.baskets import co_ordered_parts


def _orders():
    """Short orders, and a few that list nearly every part."""
    rng = random.Random(4)
    orders = {o: {min(rng.randrange(12), rng.randrange(12)) for _ in range(rng.randrange(1, 5))} for o in range(40)}
    return orders | {100 + o: set(rng.sample(range(12), 10)) for o in range(6)}


@pytest.mark.parametrize("least", [1, 2, 5, 9])
def test_pairs_match_plain_counting(spark, least):
    orders = _orders()
    lines = [(f"{order}.0", f" 0{part}") for order, parts in orders.items() for part in parts]
    # Repeated, unreadable and unknown ones don't count; neither does an order of unknown parts only.
    lines += lines[:30] + [("7", None), (None, "3"), ("n/a", "3"), ("7", "x"), ("7", "99"), ("999", "99")]
    found = co_ordered_parts(
        spark.createDataFrame(lines, "po_key string, part_key string"),
        spark.createDataFrame([(part,) for part in range(12)], "part_key bigint"),
        least,
    )
    single = Counter(part for parts in orders.values() for part in parts)
    pairs = Counter(pair for parts in orders.values() for pair in combinations(sorted(parts), 2))
    assert rows_of(found) == bag(
        [(a, b, n, single[a], single[b], n * len(orders) / (single[a] * single[b])) for (a, b), n in pairs.items() if n >= least]
    )


def test_no_lines_give_no_pairs(spark):
    lines, parts = (spark.createDataFrame([], s) for s in ("po_key string, part_key string", "part_key bigint"))
    assert co_ordered_parts(lines, parts).count() == 0
    with pytest.raises(ValueError, match="at least 1"):
        co_ordered_parts(lines, parts, 0)
