"""Removal of long byte strings that repeat, by merging Burrows-Wheeler transforms.

Texts are dealt out in runs of windows that share an anchor (see ``repeats``). Runs that
occur twice as a whole repeat, runs with a lone anchor don't. What is left are anchors
with several different runs. Their suffixes are merged: those that start at the anchor
are ordered once, with the common prefix of each and the next one. The order of the
suffixes that start one byte earlier follows from the column of preceding bytes, the
Burrows-Wheeler transform of the rows merged so far: a stable partition by that column
refines the interleave. So no other suffix is ever sorted, and suffixes whose interval
holds no second one leave the merge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.repeats import covered, repeated_windows, split_runs, text_key, with_runs
from tidewater.llm.text import BYTE_CODES, SpanHashes, pieces
from tidewater.session import materialize

MERGE_ROWS = 20_000
CONTEXT = "id long, anchor long, lo int, hi int, at int, bytes binary"


def _byte_symbols(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_CODES[data], bounds


def _contexts(texts: DataFrame, opened: DataFrame, window: int, gram: int) -> DataFrame:
    """The bytes of each run, with the place of its anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            ids, runs = batch.column("id"), batch.column("runs")
            for first, data, bounds in pieces(batch.column("text")):
                grams = SpanHashes(BYTE_CODES[data]).grams(gram).view(np.int64)
                for row, base in enumerate(bounds[:-1].tolist()):
                    for run in runs[first + row].as_py():
                        lo, hi = base + run["lo"], base + run["hi"]
                        at = hi + int(np.argmax(grams[hi : lo + window - gram + 1] == run["anchor"]))
                        content = data[lo : hi + window].tobytes()
                        rows.append((ids[first + row].as_py(), run["anchor"], run["lo"], run["hi"], at - base, content))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["id", "anchor", "lo", "hi", "at", "bytes"]
            )

    return with_runs(texts, opened.select("id", "lo", "hi", "anchor"), "inner").mapInArrow(cut, CONTEXT)


def merge_suffixes(
    contents: list[bytes], left: np.ndarray, right: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Rows and distances of all windows that occur in two rows.

    ``left`` gives the bytes before each row's anchor, ``right`` the least distance from
    a window's start to the anchor. A window is named by its row and that distance.
    """
    count = len(contents)
    after = np.zeros((count, window), np.uint8)
    before = np.zeros((count, int(left.max(initial=0)) + 1), np.uint8)
    for row, (content, cut) in enumerate(zip(contents, left.tolist(), strict=True)):
        tail = np.frombuffer(content, np.uint8, offset=cut)[:window]
        after[row, : len(tail)] = tail
        before[row, :cut] = np.frombuffer(content, np.uint8, count=cut)[::-1]
    rank = np.argsort(after.view(f"V{window}").ravel(), kind="stable")
    after, before, left, right = after[rank], before[rank], left[rank], right[rank]
    differs = after[1:] != after[:-1]
    prefix = np.zeros(count, np.int64)  # common bytes of a row and the one before it
    prefix[1:] = np.where(differs.any(1), differs.argmax(1), window)

    order, interval = np.arange(count), np.cumsum(prefix < gram)
    rows, distances = [], []
    for distance in range(window - gram + 1):
        alike = interval[1:] == interval[:-1]
        shared = np.append(alike, False) | np.insert(alike, 0, False)
        order, interval = order[shared[: len(order)]], interval[shared[: len(order)]]
        if not len(order):
            break
        block = np.cumsum(prefix < window - distance)
        here = right[order] <= distance
        mine, of = order[here], interval[here]
        twice = (of[1:] == of[:-1]) & (block[mine[1:]] == block[mine[:-1]])
        hits = mine[np.append(twice, False) | np.insert(twice, 0, False)] if len(mine) else mine
        rows.append(rank[hits])
        distances.append(np.full(len(hits), distance))
        longer = left[order] > distance
        order, interval = order[longer], interval[longer]
        preceding = before[order, distance]
        turn = np.argsort(preceding, kind="stable")
        order, interval, preceding = order[turn], interval[turn], preceding[turn]
        new = (interval[1:] != interval[:-1]) | (preceding[1:] != preceding[:-1])
        interval = np.concatenate([[0], np.cumsum(new)])[: len(order)]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *rows]), np.concatenate([none, *distances])


def _merged_windows(contexts: DataFrame, buckets: int, window: int, gram: int) -> DataFrame:
    def merge(table: pa.Table) -> pa.Table:
        lo, hi, at = (table[c].to_numpy().astype(np.int64) for c in ("lo", "hi", "at"))
        rows, distances = merge_suffixes(table["bytes"].to_pylist(), at - lo, at - hi, window, gram)
        start = pa.array((at[rows] - distances).astype(np.int32))
        return pa.table({"id": table["id"].to_numpy()[rows], "lo": start, "hi": start})

    return contexts.groupBy(F.expr(f"pmod(anchor, {buckets})")).applyInArrow(merge, "id long, lo int, hi int")


def remove_repeated_strings(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    window: int = 200,
    gram: int = 32,
    merge_rows: int = MERGE_ROWS,
) -> DataFrame:
    """Cut every byte covered by a ``window``-byte string that also starts elsewhere.

    Strings are judged on the input, so all their copies go, also within one text; they
    never reach from one text into the next. Returns ``id``, kept (the remaining bytes,
    as a cut may split a character), n_bytes, n_removed and n_spans (removed runs) for
    each row of ``docs``, repeated rows included. A null text counts as an empty one.

    ``merge_rows`` is about how many runs a task merges at once. An anchor with more
    different runs than that has its windows compared by hash over all tasks instead.
    """
    texts = text_key(docs, id, text)
    copied, opened = split_runs(texts, _byte_symbols, window, gram)
    opened = materialize(opened, "open")
    usual = opened.where(F.col("variants") <= merge_rows)
    buckets = usual.count() // merge_rows * 2 + 1
    spans = copied.union(_merged_windows(_contexts(texts, usual, window, gram), buckets, window, gram))
    crowded = opened.where(F.col("variants") > merge_rows)
    if not crowded.isEmpty():
        spans = spans.union(repeated_windows(texts, crowded, _byte_symbols, window))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in pieces(batch.column("text")):
                rows = len(bounds) - 1
                gone = covered(batch.column("runs").slice(first, rows), bounds, window, len(data))
                edge = np.zeros(len(data) + 1, bool)
                edge[bounds] = True
                begins = gone & (edge[:-1] | ~np.insert(gone, 0, False)[:-1])
                removed, spans = (np.diff(np.insert(np.cumsum(x), 0, 0)[bounds]) for x in (gone, begins))
                offsets = np.insert(np.cumsum(~gone), 0, 0)[bounds].astype(np.int32)
                kept = pa.Array.from_buffers(
                    pa.binary(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(data[~gone])]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(first, rows), kept, *map(pa.array, (np.diff(bounds), removed, spans))],
                    [id, "kept", "n_bytes", "n_removed", "n_spans"],
                )

    keyed = docs.select(F.xxhash64(id, text).alias("id"), F.col(id).alias("key"), F.col(text).alias("text"))
    kind = docs.schema[id].dataType.simpleString()
    return with_runs(keyed, spans, "left").mapInArrow(
        cut, f"`{id}` {kind}, kept binary, n_bytes long, n_removed long, n_spans long"
    )
