"""PageRank against a dense power iteration done with numpy on a small made-up graph."""

from __future__ import annotations

import numpy as np

from cabgrid.operators.flow_rank import pagerank


def _dense_pagerank(nodes, edges, d=0.85, iters=2000):
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[s], idx[t]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        dangling = r[out == 0].sum()
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * m[i] / out[i]
        r = (1 - d) / n + d * (flow + dangling / n)
    return {v: r[idx[v]] for v in nodes}


def test_matches_dense_iteration(spark):
    # Made-up graph with a self-loop, a dangling node (5) and uneven weights.
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 2.0), (3, 3, 1.0), (3, 4, 5.0), (4, 5, 1.0), (1, 5, 1.0)]
    df = spark.createDataFrame(edges, "src int, dst int, w double")
    got = {r["node"]: r["score"] for r in pagerank(df).collect()}
    want = _dense_pagerank([1, 2, 3, 4, 5], edges)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v, s in want.items():
        assert abs(got[v] - s) <= 1e-6 * s
