import os
import random
from collections import Counter

from pyspark.sql import functions as F

from tidewater.llm.quality import STATISTICS, judge, rule_statistics


def brute(text):
    text = text or ""
    blanks = " \t\n\v\f\r"
    words = text.encode().split()
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    marked = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if line.strip(blanks)]
    return (
        len(words),
        sum(len(w.decode()) for w in words),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(marked),
    )


def test_statistics_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choice(["a", "é#", " ", "b", "|"]) + rng.choice([" ", " ", "\n", "\n ", "\t"]) for _ in range(rng.randrange(80)))
        for _ in range(150)
    ]
    texts += [None, "", "\n\n", "x", "a b c d e f g h " * 9000]
    # Made up for the test: two long lines whose sums of powers modulo 2**64 are equal.
    line = "".join("ab"[k.bit_count() % 2] for k in range(1024))
    texts += [line + "\n" + line.translate(str.maketrans("ab", "ba")), line + "\n" + line]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: tuple(r[c] for c in STATISTICS) for r in rule_statistics(docs).collect()}
    assert got == {i: brute(t) for i, t in enumerate(texts)}


def test_bad_documents_go_more_often_than_good_ones(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    shares = judge(docs, labels).where("not base_failed").join(labels, "doc_id").groupBy("quality").agg(
        F.avg((~F.col("kept")).cast("int")).alias("lost")
    )
    lost = {r.quality: r.lost for r in shares.collect()}
    assert lost[1] < 0.02 and lost[0] > 10 * lost[1]


def test_no_labels_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "one two three " * 2), (2, " ".join(map(str, range(30)))), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert sorted((r.doc_id, r.n_words, r.kept) for r in judge(docs, labels).collect()) == [(1, 6, False), (2, 0, False), (2, 30, True)]
    assert judge(docs.limit(0), labels).count() == 0
