"""Quality rules on text statistics, with an isolation forest for what no fixed rule names."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text import BLANK, SpanHashes, mix, pieces, row_of, text_codes, token_spans, words
from tidewater.session import materialize

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
REPEAT_WINDOW = 8
TREE_ROWS = 256


def rule_statistics(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and the counts that the rules use, of every whole text (a null text is empty).

    n_words and word_chars: words (runs without ASCII white space) and their characters;
    n_symbols: characters of ``#*$%&|<>``; n_dup_lines: lines with a word that equal an
    earlier line; n_repeat_words: words in 8-word windows that the text holds twice.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in pieces(batch.column("text")):
                rows = len(bounds) - 1
                per_row = lambda marks, at: np.diff(np.insert(np.cumsum(marks), 0, 0)[at])
                starts, ends, at = words(data, bounds)
                solid = ~BLANK[data]
                counts = [np.diff(at), per_row(solid & ((data & 0xC0) != 0x80), bounds), per_row(SYMBOLS[data], bounds)]

                begin, end, _ = token_spans(data != 0x0A, bounds)
                filled = np.insert(np.cumsum(solid), 0, 0)
                with_word = filled[end] > filled[begin]
                begin, end = begin[with_word], end[with_word]
                row = row_of(begin, bounds)
                lines = _in_row(text_codes(data, begin, end), row)
                _, earliest = np.unique(lines, return_index=True)
                counts.append(np.bincount(row, minlength=rows) - np.bincount(row[earliest], minlength=rows))

                grams = SpanHashes(text_codes(data, starts, ends)).grams(REPEAT_WINDOW)
                row = np.repeat(np.arange(rows), np.diff(at))
                own = np.flatnonzero(row[: len(grams)] == row[REPEAT_WINDOW - 1 :][: len(grams)])
                grams = _in_row(grams[own], row[own])
                order = np.argsort(grams)
                alike = grams[order[1:]] == grams[order[:-1]]
                twice = own[order[np.append(alike, False) | np.insert(alike, 0, False)]] if len(own) else own
                depth = np.bincount(twice, minlength=len(starts) + 1) - np.bincount(
                    twice + REPEAT_WINDOW, minlength=len(starts) + 1
                )
                counts.append(per_row(np.cumsum(depth)[: len(starts)] > 0, at))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(id).slice(first, rows), *(pa.array(c.astype(np.int64)) for c in counts)],
                    [id, *STATISTICS],
                )

    kind = docs.schema[id].dataType.simpleString()
    schema = ", ".join([f"`{id}` {kind}", *(f"{c} long" for c in STATISTICS)])
    return docs.select(id, F.col(text).alias("text")).mapInArrow(count, schema)


def _in_row(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within a row."""
    return mix(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def features(counts: np.ndarray) -> np.ndarray:
    """Characters and symbols a word, and repeated lines beyond one for 20 words.

    Good texts repeat a line now and then, which must not make them stand out. Repeated
    words have a fixed rule of their own.
    """
    _, chars, symbols, lines, _ = (counts / np.maximum(counts[:, :1], 1)).T
    return np.stack([chars, symbols, np.maximum(lines - 0.05, 0)], 1).astype(np.float32)


def average_path(rows: np.ndarray) -> np.ndarray:
    """Mean path length of a failed search in a random tree of so many rows."""
    rows = np.maximum(rows, 2).astype(float)
    return 2 * (np.log(rows - 1) + 0.5772156649) - 2 * (rows - 1) / rows


def grow_forest(rows: np.ndarray, trees: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split feature (-1: leaf), split value and path length of each node of ``trees`` random trees.

    The children of node k are 2k + 1 and 2k + 2.
    """
    rng = np.random.default_rng(seed)
    depth = int(np.log2(TREE_ROWS))
    nodes = (1 << (depth + 1)) - 1
    feature, value, path = np.full((trees, nodes), -1), np.zeros((trees, nodes), np.float32), np.zeros((trees, nodes))
    for tree in range(trees):
        open_nodes = [(0, 0, rows[rng.permutation(len(rows))[:TREE_ROWS]])]
        while open_nodes:
            node, level, mine = open_nodes.pop()
            path[tree, node] = level + (average_path(np.array(len(mine))) if len(mine) > 1 else 0)
            least, most = (mine.min(0), mine.max(0)) if len(mine) else (np.zeros(1), np.zeros(1))
            varied = np.flatnonzero(least < most)
            if level == depth or not len(varied):
                continue
            feature[tree, node] = split = rng.choice(varied)
            value[tree, node] = cut = rng.uniform(least[split], most[split])
            low = mine[:, split] < cut
            open_nodes += [(2 * node + 1, level + 1, mine[low]), (2 * node + 2, level + 1, mine[~low])]
    return feature, value, path


def anomaly(forest: tuple[np.ndarray, np.ndarray, np.ndarray], rows: np.ndarray) -> np.ndarray:
    """Anomaly of each row from 0 to 1: the shorter its mean path, the higher."""
    total, every = np.zeros(len(rows)), np.arange(len(rows))
    for feature, value, path in zip(*forest, strict=True):
        node = np.zeros(len(rows), np.int64)
        for _ in range(int(np.log2(TREE_ROWS))):
            split = feature[node]
            down = 2 * node + 1 + (rows[every, split] >= value[node])
            node = np.where(split < 0, node, down)
        total += path[node]
    return 2 ** (-total / len(forest[0]) / average_path(np.array(TREE_ROWS)))


def judge(
    docs: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    quality: str = "quality",
    trees: int = 100,
    lost_share: float = 0.005,
) -> DataFrame:
    """Rule statistics of every row with base_failed, anomaly and kept.

    base_failed: fewer than 20 words, or over 30 % of them in repeated windows. Of the
    others, kept are those whose anomaly does not exceed the threshold, which is set so
    that about ``lost_share`` of the labelled good rows (``quality`` 1) lie above it; without
    such rows all are kept. The forest is grown from about ``trees`` x TREE_ROWS rows taken
    by a hash of their statistics.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    found = materialize(rule_statistics(docs, id, text).withColumn("base_failed", failed), "statistics")
    passed = found.where(~F.col("base_failed"))
    share = min(1.0, trees * TREE_ROWS / max(1, passed.count()))
    order = F.pmod(F.xxhash64(id, *STATISTICS), F.lit(1 << 20))
    sample = passed.where(order < share * (1 << 20)).orderBy(F.xxhash64(id, *STATISTICS)).select(*STATISTICS).toArrow()
    rows = features(np.stack([sample[c].to_numpy() for c in STATISTICS], 1))
    forest = docs.sparkSession.sparkContext.broadcast(grow_forest(rows, trees))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.stack([batch.column(c).to_numpy() for c in STATISTICS], 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(anomaly(forest.value, features(counts)))], [*batch.schema.names, "anomaly"]
            )

    scored = found.mapInArrow(score, found.withColumn("anomaly", F.lit(0.0)).schema)
    good = labels.where(F.col(quality) == 1).select(F.col(id).alias("good")).distinct()
    threshold = (
        scored.where(~F.col("base_failed"))
        .join(good, F.col(id) == F.col("good"), "left_semi")
        .agg(F.percentile_approx("anomaly", 1 - lost_share, 10_000))
        .first()[0]
    )
    fine = F.lit(True) if threshold is None else F.col("anomaly") <= threshold
    return scored.withColumn("kept", ~F.col("base_failed") & fine)
