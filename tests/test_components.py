import random

from tidewater.operators.components import connected_components
from tidewater.operators.identity import identity_components


def brute(links):
    label = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_random_graph_chain_and_loops(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    links += [(1000 + i, 1001 + i) for i in range(1000)] + [(5000, 5000), (5000, 5000)]
    rng.shuffle(links)
    rows = connected_components(spark.createDataFrame(links + [(None, 3)], "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == brute(links)


def test_empty_graph(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_long_chain_of_ships_is_one_identity(spark):
    links = [(f"{i:09d}", f"{i + d:07d}") for i in range(400) for d in (0, 1)]
    rows = identity_components(spark.createDataFrame(links, "mmsi string, imo_number string")).collect()
    assert len(rows) == 801
    assert {(r.component, r.nodes, r.mmsis) for r in rows} == {("000000000", 801, 400)}
