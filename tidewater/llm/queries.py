"""The corpus jobs over a folder of tables, with their production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    benchmarks,
    jaccard,
    language,
    manifest,
    mixing,
    passages,
    personal_data,
    quality,
    sharding,
    simhash,
    suffixes,
    urls,
)
from tidewater.llm.url_labels import labelled_urls
from tidewater.session import prepare, read_table

#: Verdict, host and path; a rule holds for subdomains too, and the longest that fits wins.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from training."""
    prepare(spark)
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    prepare(spark)
    groups = simhash.near_duplicates(read_table(spark, root, "documents"), shingle=3, bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document after repeated 35-word passages are cut, as counts and a digest."""
    prepare(spark)
    kept = passages.remove_repeated_passages(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document after repeated 200-byte strings are cut, as counts and a digest."""
    prepare(spark)
    kept = suffixes.remove_repeated_strings(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, also one with other numbers or names."""
    prepare(spark)
    return benchmarks.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 1, 2 and 3 in turn."""
    prepare(spark)
    mixed = mixing.mix_sources(read_table(spark, root, "documents"), weights=(1, 2, 3), most=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in 24 shards of near equal bytes."""
    prepare(spark)
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = read_table(spark, root, "documents").select("doc_id", "text", crc.alias("text_crc32"))
    return sharding.shard_documents(docs, shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def _span_text(spans: str) -> Column:
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["stop"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The personal data in every document: counts and places of strict formats, and all spans."""
    prepare(spark)
    marked = read_table(spark, root, "marked_texts")
    found = personal_data.find_personal_data(read_table(spark, root, "documents"), precision=0.97, marked=marked)
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [
        F.size(F.filter(kinds, F.lit(k).__eq__)).cast("long").alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS)
    ]
    every = found.withColumn("every", F.array_sort(F.concat("strict", "added")))
    return every.select(
        "doc_id", *counts, F.sha2(_span_text("strict"), 256).alias("base_sha256"), _span_text("every").alias("spans")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics of every document, and whether it is kept."""
    prepare(spark)
    judged = quality.judge(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return judged.select("doc_id", *quality.STATISTICS, "base_failed", "kept")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by a model fitted to the labelled URLs."""
    prepare(spark)
    labelled = spark.createDataFrame(labelled_urls(), "url string, block int")
    judged = urls.judge_urls(read_table(spark, root, "pages"), labelled, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A proof for every document, and whether a copy that lost line breaks in places passes it.

    The copy stands for one that went through a faulty transfer: documents whose id has an even
    checksum lost their line breaks there.
    """
    prepare(spark)
    faulty = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    found = F.when(faulty, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proven = manifest.build_manifest(read_table(spark, root, "documents"), found={"text": found})
    siblings = F.translate(F.array_join("proof", ""), manifest.SELF, "")
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of every document by shared 4-word runs, at a similarity of 85 percent or more."""
    prepare(spark)
    return jaccard.jaccard_groups(read_table(spark, root, "documents"), size=4, percent=85)
