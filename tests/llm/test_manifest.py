import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidewater.llm.manifest import build_manifest, fold

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, place int, root int"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root over a list of digests, and each one's siblings from the bottom up."""
    groups, siblings = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        for i, members in enumerate(groups):
            first = i - i % 3
            for m in members:
                siblings[m] += nodes[first:i] + nodes[i + 1 : first + 3]
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        groups = [sum(groups[i : i + 3], []) for i in range(0, len(groups), 3)]
    return nodes[0], siblings


def expected(rows):
    out, subroots = {}, []
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    for source in sources:
        mine = sorted((r for r in rows if r[1] == source), key=lambda r: r[0])
        leaves = [leaf(*r[:5]) for r in mine]
        subroot, siblings = tree(leaves)
        subroots.append(subroot)
        out |= {r[0]: (x, subroot, s) for r, x, s in zip(mine, leaves, siblings)}
    root, above = tree(subroots)
    return {r[0]: (*out[r[0]][:2], root, "".join(out[r[0]][2] + above[sources.index(r[1])])) for r in rows}


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_equals_a_tree_built_in_one_piece(spark, levels):
    rng = random.Random(levels)
    sources = ["hot"] * 40 + [None, "", "é", "z", "Z", "lone", *"abcdefgh"]
    rows = [(i * 7 - 50, rng.choice(sources), rng.choice([None, "en", ""]), i, rng.choice([None, "", "ä\nb", "x" * i]), 0, 0) for i in range(120)]
    rows.append((2**60, "last", None, None, "very long " * 200_000, None, None))
    broken = F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    got = build_manifest(spark.createDataFrame(rows, SCHEMA), found={"text": broken}, levels=levels).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, "".join(r.proof).replace("*", "")) for r in got} == expected(rows)
    changed = {r[0] for r in rows if r[0] % 2 == 0 and "\n" in (r[4] or "")}
    assert changed and {r.doc_id for r in got if r.folded_root != r.root} == changed
    assert all(fold(r.leaf, r.proof) == r.root for r in got)


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(1, "a", "en", 1, "x", 0, 0)] * 9 + [(None, None, None, None, None, None, None)] * 2 + [(1, "a", "en", 1, "y", 0, 0)]
    one = build_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    two = build_manifest(spark.createDataFrame(rows[::-1], SCHEMA)).collect()
    assert len(one) == 12 and len({r.root for r in one + two}) == 1
    assert all(r.folded_root == r.root for r in one)
    assert build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
