import random

import pytest

from tidewater.llm.mixing import mix_sources


def targets(sizes, most=3):
    """Share all words by weight; give what is over the limit to the others until none is over."""
    weight = {s: k % 3 + 1 for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    goal, left, open_sources = {}, sum(sizes.values()), set(sizes)
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in open_sources) for s in open_sources}
        over = {s for s in open_sources if share[s] > most * sizes[s]}
        if not over:
            return goal | share
        goal |= {s: most * sizes[s] for s in over}
        left -= sum(goal[s] for s in over)
        open_sources -= over


@pytest.mark.parametrize("group_rows", [10_000, 9])
def test_sources_meet_their_targets(spark, group_rows):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(["a", "a", "a", "é", "b", None, "c"]), 0) for i in range(1500)]
    rows += [(9000, None, "a", 0), (9001, "", "nothing", 0), (9002, "w " * 300, "tiny", 0), (9002, "w " * 300, "tiny", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mix_sources(docs, group_rows=group_rows).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    source, sizes, taken = {r[0]: r[2] for r in rows}, {}, {}
    for r in got:
        sizes[source[r.doc_id]] = sizes.get(source[r.doc_id], 0) + r["size"]
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r["size"] * r.copies
        assert 0 <= r.copies <= 3
    want = targets(sizes)
    for r in got:
        assert r.target == pytest.approx(want[source[r.doc_id]]) and r.source_size == sizes[source[r.doc_id]]
    for s, goal in want.items():
        assert abs(taken[s] - goal) < (301 if s == "tiny" else 60)
    again = mix_sources(docs.repartition(5), group_rows=group_rows).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_a_long_document_does_not_spoil_its_sources_target(spark):
    rows = [(i, "w " * (1 + i % 50), "ab"[i % 2]) for i in range(3000)] + [(9000 + k, "w " * 9000, "a") for k in range(3)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), group_rows=500).collect()
    for target in {r.target for r in got}:
        assert abs(sum(r["size"] * r.copies for r in got if r.target == target) - target) < 60


def test_copies_follow_the_fraction_on_average(spark):
    rows = [(i, "w " * (1 + i % 7), "a" if i % 2 else "b") for i in range(4000)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for words in range(1, 8):
        mine = [r for r in got if r["size"] == words and r.target > r.source_size]
        expected = mine[0].target / mine[0].source_size
        assert abs(sum(r.copies for r in mine) / len(mine) - expected) < 0.12


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
