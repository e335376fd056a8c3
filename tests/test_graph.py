"""Cores, triangles and ranks of small made-up contact networks, against direct computations."""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np
import pytest

import builders as b
from geomarts.operators import graph


def log(spark, pairs):
    rows = [b.msg(None, int(u), None, None, "2024-01-01", to=None if v is None else int(v)) for u, v in pairs]
    return b.events(spark, rows)


def networks():
    rng = np.random.default_rng(1)
    clique = list(itertools.combinations(range(100, 107), 2))
    chain = [(i, i + 1) for i in range(12)] + [(12, 100)]
    star = [(777, i) for i in range(40)] + [(3, 777), (777, 777), (5, None)]
    some = [tuple(x) for x in rng.integers(0, 30, (120, 2))]
    return {"mixed": clique + chain + star + some + some[:20], "chain": chain, "star": star}


@pytest.mark.parametrize("name", ["mixed", "chain", "star"])
def test_cores_and_triangles(spark, name):
    pairs = networks()[name]
    near = defaultdict(set)
    for u, v in pairs:
        if v is not None and u != v:
            near[int(u)].add(int(v))
            near[int(v)].add(int(u))
    core, left, k = {}, {u: set(x) for u, x in near.items()}, 1
    while left:
        while weak := [u for u, x in left.items() if len(x) < k]:
            for u in weak:
                core[u] = k - 1
                for v in left.pop(u):
                    left.get(v, set()).discard(u)
        k += 1
    arcs = graph.contact_arcs(log(spark, pairs))
    assert {tuple(r) for r in graph.contact_cores(arcs).collect()} == {(str(u), len(near[u]), core[u]) for u in near}
    expected = {}
    for u, x in near.items():
        closed = sum(w in near[v] for v, w in itertools.combinations(x, 2))
        expected[str(u)] = (len(x), closed, pytest.approx(closed / (len(x) * (len(x) - 1) / 2)) if len(x) > 1 else None)
    assert {r.user_id: (r.contacts, r.triangles, r.clustering) for r in graph.contact_triangles(arcs).collect()} == expected


def test_ranks_solve_the_equation(spark):
    pairs = {(int(u), int(v)) for u, v in networks()["mixed"] if v is not None and u != v}
    users = sorted({u for pair in pairs for u in pair})
    at, n = {u: i for i, u in enumerate(users)}, len(users)
    move = np.zeros((n, n))
    for u, v in pairs:
        move[at[v], at[u]] = 1
    wrote = move.sum(axis=0)
    move = np.where(wrote > 0, move / np.maximum(wrote, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))
    found = {r.user_id: r.score for r in graph.contact_rank(log(spark, pairs)).collect()}
    assert found == {str(u): pytest.approx(exact[at[u]], rel=1e-3) for u in users}
    assert sum(found.values()) == pytest.approx(1)


def test_a_log_without_direct_messages(spark):
    none = log(spark, [(1, None), (2, 2)])
    arcs = graph.contact_arcs(none)
    assert graph.contact_cores(arcs).count() == graph.contact_triangles(arcs).count() == graph.contact_rank(none).count() == 0


def test_cores_of_a_long_chain_take_many_rounds(spark):
    """The ends of the chain decide what its middle is, one step a round."""
    arcs = graph.contact_arcs(log(spark, [(i, i + 1) for i in range(70)]))
    assert {r.core_number for r in graph.contact_cores(arcs).collect()} == {1}


def test_ranks_that_settle_slowly(spark):
    """Users 1 and 2 hand their scores to and fro, for some forty rounds."""
    found = {r.user_id: r.score for r in graph.contact_rank(log(spark, [(1, 2), (2, 1), (3, 1)]), tolerance=1e-3).collect()}
    first = (0.05 + 0.85 * 0.05 + 0.85 * 0.05) / (1 - 0.85**2)
    assert found == {"1": pytest.approx(first, rel=1e-2), "2": pytest.approx(0.05 + 0.85 * first, rel=1e-2), "3": pytest.approx(0.05)}
