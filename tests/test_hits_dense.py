"""HITS against a dense power iteration in NumPy on a small random graph."""

from __future__ import annotations

import random

import numpy as np
import pytest

from linkrank.operators.scoring import hits, hits_converged
from linkrank.operators.sizing import BROADCAST_ROWS


def random_graph(seed=11, nodes=25, links=90):
    rng = random.Random(seed)
    edges = [(rng.randint(1, nodes), rng.randint(1, nodes)) for _ in range(links)]
    edges += [(3, 3), (3, 3), (7, 1), (7, 1)]  # a repeated self-link and a repeated link
    return nodes, edges


def dense_hits(nodes, edges, rounds=None, tolerance=1e-10, max_rounds=1000):
    a_mat = np.zeros((nodes + 1, nodes + 1))
    for s, d in edges:
        a_mat[s, d] += 1.0
    hub = np.ones(nodes + 1)
    hub[0] = 0.0
    auth = np.zeros(nodes + 1)
    done = 0
    while True:
        done += 1
        new_auth = a_mat.T @ hub
        new_auth = new_auth / new_auth.sum() if new_auth.sum() else new_auth
        new_hub = a_mat @ new_auth
        new_hub = new_hub / new_hub.sum() if new_hub.sum() else new_hub
        change = (np.abs(new_auth - auth).sum(), np.abs(new_hub - hub).sum())
        auth, hub = new_auth, new_hub
        if rounds is not None and done == rounds:
            return auth, hub, done
        if rounds is None and (max(change) <= tolerance or done == max_rounds):
            return auth, hub, done


@pytest.fixture(params=[BROADCAST_ROWS, 0], ids=["sent to every task", "bucketed"])
def bound(request):
    return request.param


@pytest.fixture(scope="module")
def graph(spark):
    nodes, edges = random_graph()
    edge_df = spark.createDataFrame(edges, "src bigint, dst bigint")
    node_df = spark.createDataFrame([(i,) for i in range(1, nodes + 1)], "id bigint")
    return nodes, edges, edge_df, node_df


def test_twenty_five_rounds(graph, bound):
    nodes, edges, edge_df, node_df = graph
    auth, hub, _ = dense_hits(nodes, edges, rounds=25)
    got = {r.id: (r.authority, r.hub) for r in hits(edge_df, node_df, broadcast_rows=bound).collect()}
    assert set(got) == set(range(1, nodes + 1))
    for i in range(1, nodes + 1):
        assert got[i][0] == pytest.approx(auth[i], rel=1e-9, abs=1e-12)
        assert got[i][1] == pytest.approx(hub[i], rel=1e-9, abs=1e-12)


def test_until_converged(graph, bound):
    nodes, edges, edge_df, node_df = graph
    auth, hub, rounds = dense_hits(nodes, edges, max_rounds=60)
    rows = hits_converged(edge_df, node_df, max_rounds=60, broadcast_rows=bound).collect()
    assert abs(rows[0].rounds - rounds) <= 1
    got = {r.id: (r.authority, r.hub) for r in rows}
    for i in range(1, nodes + 1):
        assert got[i][0] == pytest.approx(auth[i], rel=1e-6, abs=1e-9)
        assert got[i][1] == pytest.approx(hub[i], rel=1e-6, abs=1e-9)
