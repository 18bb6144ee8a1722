"""Runs of overlapping windows that may repeat, and the removal of those that do.

Every window of ``window`` symbols has a smallest ``gram`` (by hash, the leftmost of
equals): its anchor. Neighbouring windows mostly share their anchor, so a text becomes a
short list of runs of windows. Equal windows always have equal anchors, so only runs
whose anchor occurs twice can hold a repeat, and a run that occurs twice as a whole
repeats in all its windows. This is how k-mer counters and de Bruijn graph builders
deal out their work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text import SpanHashes, pieces, row_of, signed
from tidewater.session import materialize

RUN = "id long, lo int, hi int, anchor long, path long"
#: Turns (bytes, row bounds) into (symbols, row bounds in symbols).
Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_POSITION = np.uint64((1 << 31) - 1)


def anchored_runs(symbols: np.ndarray, bounds: np.ndarray, window: int, gram: int):
    """First and last window start, anchor position, anchor hash and path hash of each run."""
    none = np.zeros(0, np.int64)
    if len(symbols) < window:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    hashes = SpanHashes(symbols)
    grams = hashes.grams(gram)
    least = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
    width, reach = window - gram + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[: reach - width], least[width - reach :])
    row_end = np.repeat(bounds[1:], np.diff(bounds))[: len(least)]
    start = np.flatnonzero(np.arange(len(least)) + window <= row_end)
    if not len(start):
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    anchor = (least[start] & _POSITION).astype(np.int64)
    head = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    lo, hi = start[head], start[np.append(head[1:], len(start)) - 1]
    return lo, hi, anchor[head], grams[anchor[head]], hashes.of(lo, hi + window)


def text_key(docs: DataFrame, id: str, text: str) -> DataFrame:
    """``id`` (a hash of id and text, equal only for repeated rows) and ``text``."""
    return docs.select(F.xxhash64(id, text).alias("id"), F.col(text).alias("text"))


def find_runs(texts: DataFrame, symbols: Symbols, window: int, gram: int) -> DataFrame:
    """All runs of all texts."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for first, data, bounds in pieces(batch.column("text")):
                found, at = symbols(data, bounds)
                lo, hi, _, anchor, path = anchored_runs(found, at, window, gram)
                row = row_of(lo, at)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[first + row]),
                        pa.array((lo - at[row]).astype(np.int32)),
                        pa.array((hi - at[row]).astype(np.int32)),
                        pa.array(signed(anchor)),
                        pa.array(signed(path)),
                    ],
                    ["id", "lo", "hi", "anchor", "path"],
                )

    return texts.mapInArrow(runs, RUN)


def split_runs(texts: DataFrame, symbols: Symbols, window: int, gram: int) -> tuple[DataFrame, DataFrame]:
    """(copied, open) runs of the texts; all other runs hold no repeated window.

    copied: id, lo, hi of every run that occurs twice or more as a whole.
    open: id, lo, hi, anchor and variants of one run for each path of an anchor that has
    several paths. Only these need a comparison window by window.
    """
    runs = find_runs(texts, symbols, window, gram)
    anchors = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    shared = materialize(runs.join(materialize(anchors, "anchors"), "anchor"), "runs")
    paths = materialize(
        shared.groupBy("anchor", "path").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "lo", "hi")).alias("site")),
        "paths",
    )
    variants = paths.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1")
    copied = shared.join(paths.where("n > 1").select("anchor", "path"), ["anchor", "path"]).select("id", "lo", "hi")
    opened = paths.join(materialize(variants, "variants"), "anchor").select("site.*", "anchor", "variants")
    return copied, opened


def repeated_windows(texts: DataFrame, opened: DataFrame, symbols: Symbols, window: int) -> DataFrame:
    """id, lo, hi of the single windows of ``opened`` runs that occur in two of these runs."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, runs = batch.column("id").to_numpy(), batch.column("runs")
            for first, data, bounds in pieces(batch.column("text")):
                found, at = symbols(data, bounds)
                hashes = SpanHashes(found)
                mine = runs.slice(first, len(at) - 1)
                row = np.repeat(np.arange(len(mine)), mine.value_lengths().to_numpy())
                lo, hi = (mine.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
                anchor = mine.flatten().field(2).to_numpy()
                count = hi - lo + 1
                run = np.repeat(np.arange(len(lo)), count)
                start = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) + lo[run]
                base = start + at[row[run]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[first + row[run]]),
                        pa.array(start.astype(np.int32)),
                        pa.array(anchor[run]),
                        pa.array(signed(hashes.of(base, base + window))),
                    ],
                    ["id", "lo", "anchor", "edge"],
                )

    sites = with_runs(texts, opened.select("id", "lo", "hi", "anchor"), "inner").mapInArrow(
        windows, "id long, lo int, anchor long, edge long"
    )
    sites = materialize(sites, "windows")
    many = sites.groupBy("anchor", "edge").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor", "edge")
    found = sites.join(materialize(many, "edges"), ["anchor", "edge"])
    return found.select("id", "lo", F.col("lo").alias("hi"))


def with_runs(texts: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """Each text with the list of its runs."""
    fields = [c for c in runs.columns if c != "id"]
    lists = runs.groupBy("id").agg(F.collect_list(F.struct(*fields)).alias("runs"))
    return texts.join(lists, "id", how)


def covered(runs: pa.Array, at: np.ndarray, window: int, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a window of the ``runs`` listed for each row."""
    row = np.repeat(np.arange(len(runs)), np.nan_to_num(runs.value_lengths().to_numpy(zero_copy_only=False)).astype(int))
    flat = runs.flatten()
    lo, hi = (flat.field(k).to_numpy().astype(np.int64) for k in (0, 1))
    depth = np.bincount(at[row] + lo, minlength=size + 1)[: size + 1]
    depth = depth - np.bincount(at[row] + hi + window, minlength=size + 1)[: size + 1]
    return np.cumsum(depth[:size]) > 0
