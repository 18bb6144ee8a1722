import random
from collections import Counter

import pytest

from tidewater.llm.passages import remove_repeated_passages
from tidewater.llm.suffixes import remove_repeated_strings

SCHEMA = "doc_id long, text string, id string, runs int, kept_text string"


def made_up_texts(words, unit, seed):
    """Texts with copies, near copies, shared passages, loops and odd rows."""
    rng = random.Random(seed)
    fresh = lambda n: [rng.choice(words) for _ in range(n)]
    shared = [fresh(unit * 2) for _ in range(4)]
    rows = [fresh(rng.randrange(unit * 6)) for _ in range(40)]
    for row in rows[:25]:
        for passage in rng.choices(shared, k=2):
            at, cut = rng.randrange(len(row) + 1), rng.randrange(unit)
            row[at:at] = passage[cut : cut + unit + rng.randrange(unit)]
    for row in rows[5:15]:
        near = list(row)
        near[len(near) // 2 : len(near) // 2 + 1] = fresh(1)
        rows += [list(row), near, near]
    rows += [fresh(3) * unit, fresh(1) * (unit * 3), fresh(unit), []]
    texts = ["".join(w + rng.choice([" ", "  ", "\n", "\t"]) for w in row) for row in rows]
    return [*texts, None, "", " \n"]


def repeated(rows, window):
    """For each row, which symbols a repeated window covers."""
    count = Counter(tuple(r[i : i + window]) for r in rows for i in range(len(r) - window + 1))
    marks = []
    for r in rows:
        mark = [False] * len(r)
        for i in range(len(r) - window + 1):
            if count[tuple(r[i : i + window])] > 1:
                mark[i : i + window] = [True] * window
        marks.append(mark)
    return marks


def table(spark, texts):
    rows = [(i, t, "x", i, "y") for i, t in enumerate(texts)]
    rows += [rows[7], (None, "a row without a number " * 9, None, None, None), (3, texts[4], None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), [(r[0], r[1]) for r in rows]


@pytest.mark.parametrize("seed", range(3))
def test_passages_equal_brute_force(spark, seed):
    docs, rows = table(spark, made_up_texts(["ab", "b", "é,", "D.", "ab."], 9, seed))
    tokens = [(t or "").encode().split() for _, t in rows]
    want = sorted(
        (str(i), b" ".join(w for w, m in zip(r, mark) if not m).decode(), len(r), sum(mark))
        for (i, _), r, mark in zip(rows, tokens, repeated(tokens, 9))
    )
    got = remove_repeated_passages(docs, window=9, gram=3).collect()
    assert sorted((str(r.doc_id), r.kept_text, r.n_words, r.n_removed) for r in got) == want


@pytest.mark.parametrize("merge_rows", [20_000, 3])
def test_strings_equal_brute_force(spark, merge_rows):
    docs, rows = table(spark, made_up_texts(["ab", "b\0", "é", "a"], 12, 7))
    tokens = [(t or "").encode() for _, t in rows]
    want = sorted(
        (
            str(i),
            bytes(b for b, m in zip(r, mark) if not m),
            len(r),
            sum(mark),
            sum(m and not p for m, p in zip(mark, [False, *mark])),
        )
        for (i, _), r, mark in zip(rows, tokens, repeated(tokens, 20))
    )
    got = remove_repeated_strings(docs, window=20, gram=6, merge_rows=merge_rows).collect()
    assert sorted((str(r.doc_id), bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got) == want


def test_long_words_made_to_have_equal_running_sums_differ(spark):
    # Made up for the test: sums of powers modulo 2**64 are equal for these two words.
    one = "".join("ab"[k.bit_count() % 2] for k in range(1024))
    other = one.translate(str.maketrans("ab", "ba"))
    rest = " ".join(f"word{k}" for k in range(34))
    docs = spark.createDataFrame([(1, f"{one} {rest}"), (2, f"{other} {rest}")], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_passages(docs).collect()] == [0, 0]
    docs = docs.limit(1).union(docs.limit(1))
    assert [r.n_removed for r in remove_repeated_passages(docs).collect()] == [35, 35]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(docs).count() == 0
    assert remove_repeated_strings(docs).count() == 0
