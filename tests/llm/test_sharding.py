import random
from collections import defaultdict

from tidewater.llm.sharding import shard_documents


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark):
    rng = random.Random(9)
    texts = ["x" * rng.randrange(400) for _ in range(60)]
    rows = [(i, "one text that a third of all rows hold" if i % 3 == 0 else rng.choice(texts) + str(i % 97), "s") for i in range(6000)]
    rows += [(6001, None, None), (6002, "", None), (6003, "é" * 1500, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    got = shard_documents(docs, shards=6, parts_per_shard=3).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    shards = defaultdict(list)
    for r in got:
        assert r["size"] == len((r.text or "").encode()) + 8
        shards[r.shard].append(r)
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert set(shards) == set(range(6)) and max(sizes) < 1.03 * min(sizes)
    for mine in shards.values():
        mine.sort(key=lambda r: r.slot)
        assert [r.slot for r in mine] == list(range(len(mine)))
        runs = [r.text for r, before in zip(mine, [None, *mine]) if before is None or r.text != before.text]
        assert len(runs) == len(set(runs))


def test_few_rows_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "doc_id long, text string")
    got = shard_documents(docs).collect()
    assert len(got) == 3 and len({(r.shard, r.slot) for r in got}) == 3 and all(0 <= r.shard < 24 for r in got)
    assert shard_documents(docs.limit(0)).count() == 0
