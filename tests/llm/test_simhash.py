import random

import numpy as np
import pytest
import xxhash

from tidewater.llm.simhash import link_fingerprints, near_duplicates
from tidewater.operators.components import connected_components


def brute_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def components(prints, bits):
    label = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_documents_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["One", "two", "ÄB", "b", "c.", "d"]) for _ in range(rng.randrange(60))) for _ in range(60)]
    texts += [t + " end" for t in texts[:30]] + [t.upper() for t in texts[:10]] + [None, "", " \t", "a", "A b", "x " * 50_000]
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id int")).collect()
    prints = [brute_fingerprint(t) for t in texts]
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == dict(enumerate(prints))
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(components(prints, 3)))


@pytest.mark.parametrize("group_rows", [1024, 16])
def test_links_keep_every_near_pair_connected(spark, group_rows):
    rng = random.Random(11)
    flip = lambda x, n: x ^ sum(1 << k for k in rng.sample(range(64), n))
    prints = [rng.getrandbits(64) for _ in range(150)]
    for _ in range(350):
        prints.append(flip(rng.choice(prints), rng.randrange(1, 5)))
    prints = sorted(set(prints))
    table = spark.createDataFrame([(int(np.int64(np.uint64(p))),) for p in prints], "fingerprint long")
    rows = connected_components(link_fingerprints(table, 3, group_rows)).collect()
    root = {r.node % 2**64: r.component for r in rows}
    want = components(prints, 3)
    got = [root.get(p, ("alone", p)) for p in prints]
    assert len(set(zip(want, got))) == len(set(want)) == len(set(got))


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(2, "a b c d"), (2, "a b c d"), (None, "a b c d"), (None, "quite another text here")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("2", "2"), ("2", "2"), ("None", "2"), ("None", "None")]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
