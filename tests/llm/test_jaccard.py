import random
from itertools import combinations

import numpy as np
import pytest

from tidewater.llm.jaccard import jaccard_groups, link_sets, shared_hashes

SCHEMA = "doc_id long, text string, component_id int, digest string, label int"


def grams(text):
    words = (text or "").encode().lower().split()
    return frozenset(b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def components(sets, percent=85):
    label = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        both = len(sets[i] & sets[j])
        if sets[i] and label[i] != label[j] and 100 * both >= percent * len(sets[i] | sets[j]):
            old, new = max(label[i], label[j]), min(label[i], label[j])
            label = [new if x == old else x for x in label]
    return label


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice("pqrstuvw") * 3
    return words


@pytest.mark.parametrize("guests", [False, True])
def test_tree_join_connects_what_brute_force_connects(guests):
    for seed in range(60):
        rng = random.Random(seed)
        bases = [rng.sample(range(400), rng.randrange(1, 60)) for _ in range(4)]
        sets = []
        for _ in range(40):
            base = rng.choice(bases)
            kept = {x for x in base if rng.random() > 0.06} | {rng.randrange(400, 500) for _ in range(rng.randrange(4))}
            sets.append(frozenset(kept or base))
        sets = list(set(sets))
        guest = np.array([guests and i % 4 == 0 for i in range(len(sets))])
        label = np.arange(len(sets))
        links = link_sets([np.array(sorted(s), np.uint64) for s in sets], label, guest, 85)
        got = list(range(len(sets)))
        for a, b in links:
            assert 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
            got = [got[a] if x == got[b] else x for x in got]
        if guests:
            # Every guest is linked with what it resembles, directly or through other guests.
            pairs = [(i, j) for i in np.flatnonzero(guest) for j in np.flatnonzero(~guest)]
            assert all(got[i] == got[j] for i, j in pairs if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]))
        else:
            want = components(sets)
            assert len(set(zip(want, got))) == len(set(want)) == len(set(got))


@pytest.mark.parametrize("block_grams", [4_000_000, 300])
def test_equals_comparing_all_pairs(spark, block_grams):
    rng = random.Random(9)
    vocabulary = ["One", "two", "ÄB", "b", "c.", "d", *(f"w{i}" for i in range(60))]
    bases = [rng.choices(vocabulary, k=k) for k in (3, 4, 5, 12, 60, 150, 150)]
    passage = rng.choices(vocabulary, k=50)
    texts = []
    for _ in range(90):
        texts.append(" ".join(edited(rng, rng.choice(bases), rng.randrange(3))))
        texts.append(" ".join([*passage, *rng.choices(vocabulary, k=rng.randrange(60))]))
    texts += [t.upper() for t in texts[:9]] + texts[:20]
    texts += [None, "", " \t", "a", "A", "b a", "b A\n", "x " * 30_000, "y" * 2000 + " z z z", "y" * 1999 + "x z z z"]
    rows = [(i, t, 0, "d", 1) for i, t in enumerate(texts)]
    got = jaccard_groups(spark.createDataFrame(rows, SCHEMA), block_grams=block_grams).collect()
    sets = [grams(t) for t in texts]
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in enumerate(sets)}
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(components(sets)))


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(2, "a b c d"), (2, "a b c d"), (None, "a b c d"), (None, "quite another text here"), (None, None), (5, "")]
    got = jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(2, 1, 2), (2, 1, 2), (None, 1, 2), (None, 1, None), (None, 0, None), (5, 0, 5)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert jaccard_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_linked_sets_share_enough_of_their_sketches():
    rng = random.Random(2)
    least = min(sum(rng.random() < 0.85 for _ in range(48)) for _ in range(20_000))
    assert 15 < shared_hashes(85) < least
