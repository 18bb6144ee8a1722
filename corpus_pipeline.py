"""Prepare a training corpus from ``documents``: filter, de-duplicate, decontaminate, mix, shard.

Each stage takes (spark, docs, root), where ``root`` is the folder of tables, and returns a
DataFrame. All but the last keep the columns of ``docs``. Null ids and repeated rows are fine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import benchmarks, language, mixing, sharding, simhash
from tidewater.session import materialize, prepare, read_table

KEY = "_stage_key"


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter, or in no language that the model is half sure of."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = language.identify(rows, language.train(docs))
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.5)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    keyed = docs.withColumn(KEY, F.struct("doc_id", F.xxhash64("text").alias("text")))
    groups = simhash.near_duplicates(keyed, id=KEY, shingle=3, bits=3)
    first = materialize(groups.select(F.col("component_id").alias(KEY)).distinct(), "first")
    return keyed.join(first, KEY, "left_semi").dropDuplicates([KEY]).drop(KEY)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed = docs.withColumn(KEY, F.xxhash64("doc_id", "text"))
    leaks = benchmarks.find_leaks(keyed, read_table(spark, root, "benchmark"), id=KEY)
    return keyed.join(materialize(leaks.select(KEY).distinct(), "leaks"), KEY, "left_anti").drop(KEY)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents so that sources come near their share of all words."""
    keyed = docs.withColumn(KEY, F.xxhash64(*docs.columns))
    mixed = mixing.mix_sources(keyed, id=KEY, weights=(1, 2, 3), most=3)
    copies = materialize(mixed.groupBy(KEY).agg(F.sum("copies").alias("copies")).where("copies > 0"), "copies")
    taken = keyed.join(copies.select(F.col(KEY).alias("_taken"), F.col("copies").alias("_copies")), F.col(KEY) == F.col("_taken"))
    times = F.explode(F.sequence(F.lit(1), F.col("_copies")))
    return taken.dropDuplicates([KEY]).select(*docs.columns, times.alias(KEY)).drop(KEY)


def write_order(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give each document its place in 24 shards of near equal bytes."""
    return sharding.shard_documents(docs, shards=24)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("shards", write_order),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The sharded corpus: all stages, each one's result written before the next begins."""
    prepare(spark)
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
