"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text import pieces

UNKNOWN = "und"
BUCKETS = 1 << 16
#: Odd multipliers for the characters of an n-gram, by its length.
GRAMS = ((0x9E3779B1,), (0x85EBCA6B, 0xC2B2AE35), (0x27D4EB2F, 0x165667B1, 0xD3A2646D))
LOWER = np.array([ord(c) if len(c := chr(i).lower()) == 1 else i for i in range(0x530)], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of BUCKETS n-gram buckets (and one empty bucket) in each language."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray


def gram_buckets(data: np.ndarray, bounds: np.ndarray) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Buckets of the n-grams from each lower-cased character on, by length; the rows' character bounds.

    An n-gram that would reach into the next row is in the empty bucket.
    """
    chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    at = np.insert(np.cumsum((data & 0xC0) != 0x80), 0, 0)[bounds]
    chars = np.where(chars < len(LOWER), LOWER[np.minimum(chars, len(LOWER) - 1)], chars)

    def of(factors: tuple[int, ...]) -> np.ndarray:
        size = max(0, len(chars) - len(factors) + 1)
        code = np.full(size, len(factors), np.uint32)
        for k, factor in enumerate(factors):
            code = (code ^ (code >> np.uint32(15))) + chars[k : k + size] * np.uint32(factor)
        bucket = np.full(len(chars), BUCKETS, np.int32)
        bucket[:size] = (code * np.uint32(0x9E3779B1)) >> np.uint32(16)
        for back in range(1, len(factors)):
            bucket[np.maximum(at[1:] - back, at[:-1])[np.diff(at) > 0]] = BUCKETS
        return bucket

    return (of(factors) for factors in GRAMS), at


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", rows_per_language: int = 4000) -> LanguageModel:
    """Fit on about ``rows_per_language`` different texts of each language, taken by a hash of the text.

    Rows without text or language are left out; language frequencies count all rows, copies too.
    The driver gets BUCKETS counts a language and nothing that grows with the rows.
    """
    labelled = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    totals = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.xxhash64("text")).alias("texts")).collect()
    sizes, texts = ({r.lang: r[c] for r in totals} for c in ("n", "texts"))
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS + 1, 0), np.float32))
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, rows_per_language / texts[k])))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for language in pc.unique(batch.column("lang")).to_pylist():
                mine = batch.filter(pc.equal(batch.column("lang"), language))
                total = totals.setdefault(language, np.zeros(BUCKETS + 1, np.int64))
                for _, data, bounds in pieces(mine.column("text")):
                    for buckets in gram_buckets(data, bounds)[0]:
                        total += np.bincount(buckets, minlength=BUCKETS + 1)
        for language, total in totals.items():
            bucket = np.flatnonzero(total[:BUCKETS])
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(bucket), pa.string()), pa.array(bucket), pa.array(total[bucket])], ["lang", "bucket", "n"]
            )

    counts = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    matrix = np.ones((BUCKETS + 1, len(languages)))
    column = np.searchsorted(np.array(languages), np.array(table["lang"].to_pylist(), dtype=str))
    matrix[table["bucket"].to_numpy(), column] += table["n"].to_numpy()
    weights = np.log(matrix / matrix[:BUCKETS].sum(0))
    weights[BUCKETS] = 0
    rows = np.array([sizes[k] for k in languages], float)
    return LanguageModel(languages, np.log(rows / rows.sum()), weights.astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score, the probability of that language given the whole text.

    A text that is null or has no letter gets ``und`` and score 0, as does every text if
    the model knows no language. Columns of these two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    names = schema.names

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        labels = np.array([*model.languages, UNKNOWN], object)
        by_language = np.ascontiguousarray(model.weights.T)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            known = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best, score = np.full(len(batch), -1), np.zeros(len(batch))
            for first, data, bounds in pieces(column) if model.languages else ():
                buckets, at = gram_buckets(data, bounds)
                full = np.flatnonzero(np.diff(at))
                if not len(full):
                    continue
                logs = np.tile(model.prior, (len(full), 1))
                for bucket in buckets:
                    for k, weights in enumerate(by_language):
                        logs[:, k] += np.add.reduceat(weights[bucket], at[full], dtype=np.float64)
                odds = np.exp(logs - logs.max(1, keepdims=True))
                best[first + full], score[first + full] = odds.argmax(1), 1 / odds.sum(1)
            best, score = np.where(known, best, -1), np.where(known, score, 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(labels[best], pa.string()), pa.array(score)], names
            )

    return docs.mapInArrow(predict, schema)
