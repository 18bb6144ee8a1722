import os

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    item = "how many of the seven small boats came back to the harbour before the storm began that night"
    english = ["the ship was in the harbour and the crew of it went to the town", "it is the first of the long days that we have at sea"]
    rows = [(i, f"{english[i % 2]} {i} {i * 7} {i * 31} " * 2, "en", f"s{i % 3}", i) for i in range(60)]
    rows += [(100, rows[0][1], "en", "s0", 1), (101, rows[0][1], "en", "s0", 1), (102, "so " + item, "en", "s1", 1)]
    rows += [(103, None, None, None, None), (104, "123 456", "en", "s1", 7), (None, rows[1][1] + "x", None, None, None), rows[5], rows[5]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect(spark, root):
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    ids, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = [r.doc_id for r in docs.collect()]
        docs = stage(spark, docs, root)
        ids[name] = [r.doc_id for r in docs.collect()]
        assert set(ids[name]) <= set(before)
        assert docs.columns[:4] == columns[:4] and (name == "shards" or docs.columns == columns)
        docs.write.parquet(out := os.path.join(root, name))
        docs = spark.read.parquet(out)
    assert not {103, 104} & set(ids["language"]) and {0, 102, None} <= set(ids["language"])
    assert ids["near_duplicates"].count(5) <= 1 and not {100, 101} & set(ids["near_duplicates"])
    assert 102 in ids["near_duplicates"] and set(ids["near_duplicates"]) - set(ids["benchmark_leaks"]) == {102}
    assert max(ids["source_mix"].count(i) for i in ids["source_mix"]) <= 3
    assert sorted(map(str, ids["shards"])) == sorted(map(str, ids["source_mix"]))


def test_empty_table(spark, root):
    docs = spark.read.parquet(os.path.join(root, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0
