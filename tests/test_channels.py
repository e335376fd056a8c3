"""Similar and recommended channels on made-up subscriptions, against a comparison of all pairs."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pytest

import builders as b
from geomarts.operators.channels import similar_channels
from geomarts.operators.social import channel_recommendations


@pytest.mark.parametrize("many_channels", [1, 3, 1000])
def test_no_similar_pair_is_lost(spark, many_channels):
    rng = np.random.default_rng(5)
    channels = {c: {int(u) for u in rng.integers(0, 25, rng.integers(1, 12))} for c in range(40)}
    channels |= {100 + c: {777} for c in range(6)} | {200: {777, 778}, 201: {777, 778, 1}, 202: set(range(25))}
    rows = [b.subscription(u, c, None, None, "2024-01-01") for c, users in channels.items() for u in users] * 2
    rows += [b.subscription(None, 1, 0.0, 0.0, "2024-01-01"), b.subscription(5, None, 0.0, 0.0, "2024-01-01"), b.reaction(5, 0.0, 0.0, "2024-01-01")]
    expected = set()
    for c, d in itertools.combinations(sorted(channels), 2):
        common, every = len(channels[c] & channels[d]), len(channels[c] | channels[d])
        if common / every >= 0.2:
            expected.add((c, d, len(channels[c]), len(channels[d]), common, common / every))
    found = similar_channels(b.events(spark, rows), many_channels=many_channels).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


@pytest.mark.parametrize("hubs", [0, 3, 20])
def test_recommended_channels_with_accounts_that_everybody_knows(spark, hubs):
    rng = np.random.default_rng(3)
    channels = {u: {int(c) for c in rng.integers(0, 60, rng.integers(0, 6))} for u in range(40)} | {u: set(range(u - 100, 60, u - 98)) for u in (100, 101, 102)}
    written = {tuple(sorted(map(int, p))) for p in rng.integers(0, 40, (50, 2)) if p[0] != p[1]}
    written |= {(u, hub) for hub in (100, 101, 102) for u in range(40) if rng.random() < 0.7} | {(100, 101)}
    contacts = {u: {a + b - u for a, b in written if u in (a, b)} for u in channels}
    expected = set()
    for u, theirs in contacts.items():
        counts = Counter(c for v in theirs for c in channels[v] - channels[u])
        best = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:4]
        expected |= {(str(u), rank, c, n) for rank, (c, n) in enumerate(best, 1)}
    rows = [b.subscription(u, c, None, None, "2024-01-01") for u, theirs in channels.items() for c in theirs] * 2
    rows += [b.msg(None, u, None, None, "2024-01-01", to=v) for u, v in written] + [b.msg(None, 1, None, None, "2024-01-01", to=1)]
    found = channel_recommendations(b.events(spark, rows), 4, hubs).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_long_lists_are_fetched_for_counted_pairs_only(spark):
    """Users of many channels are listed by channel; pairs still being counted must not carry these lists."""
    rows = [b.subscription(u, c, None, None, "2024-01-01") for c in range(5) for u in range(c, c + 4)]
    similar_channels(b.events(spark, rows), many_channels=2).createOrReplaceTempView("alike")
    plan = spark.sql("EXPLAIN SELECT * FROM alike").first()[0]
    assert "busy_users" in plan and "Aggregate" not in plan
