"""Components over edges, in few rounds even along a chain."""

import random

from lakecdc.llm import components


def test_a_long_chain_is_connected_in_few_steps(spark, monkeypatch):
    steps = []
    stored = components.stored
    monkeypatch.setattr(components, "stored", lambda df, name: steps.append(name) or stored(df, name))
    ids = list(range(1000))
    labels = spark.createDataFrame([(i, i) for i in ids + [5000]], "id long, label long")
    edges = spark.createDataFrame([(i, i + 1) for i in ids[:-1]], "a long, b long")
    got = {r.id: r.label for r in components.connect(labels, edges).collect()}
    assert got == {i: 0 for i in ids} | {5000: 5000}
    assert len(steps) < 20


def test_random_edges_give_the_smallest_reachable_ids(spark):
    random.seed(4)
    edges = [(random.randrange(60), random.randrange(60)) for _ in range(45)]
    want = {i: i for i in range(60)}
    for _ in want:
        for a, b in edges:
            want[a] = want[b] = min(want[a], want[b])
    labels = spark.createDataFrame([(i, i) for i in range(60)], "id long, label long")
    got = components.connect(labels, spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.id: r.label for r in got} == want
