"""Removal of long word passages that repeat, on a compacted de Bruijn graph.

Every window of ``window`` words is an edge of the graph. Edges that follow each other
and share their anchor (see ``repeats``) form a path. A path without a branch, whose
every copy is the same from end to end, is compacted to one row and found by joining
paths, not edges. Only where paths of one anchor branch are they opened into their edges,
which are then joined one by one. The spans found this way go back to the coordinates of
the texts they came from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.repeats import covered, repeated_windows, split_runs, text_key, with_runs
from tidewater.llm.text import join_words, pieces, text_codes, words


def _word_symbols(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, at = words(data, bounds)
    return text_codes(data, starts, ends), at


def remove_repeated_passages(
    docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = 35, gram: int = 12
) -> DataFrame:
    """Cut every word covered by a ``window``-word sequence that also starts elsewhere.

    Words are runs of characters other than ASCII white space, compared unchanged.
    Sequences are judged on the input, so all their copies go, also within one text.
    Returns ``id``, kept_text (kept words joined by a space), n_words and n_removed for
    each row of ``docs``, repeated rows included. A null text counts as one without words.
    """
    texts = text_key(docs, id, text)
    copied, branched = split_runs(texts, _word_symbols, window, gram)
    spans = copied.union(repeated_windows(texts, branched, _word_symbols, window))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in pieces(batch.column("text")):
                rows = len(bounds) - 1
                starts, ends, at = words(data, bounds)
                gone = covered(batch.column("runs").slice(first, rows), at, window, len(starts))
                kept_text = join_words(data, bounds, starts, ends, at, ~gone)
                removed = np.concatenate([[0], np.cumsum(gone)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("key").slice(first, rows),
                        kept_text,
                        pa.array(np.diff(at)),
                        pa.array(np.diff(removed[at])),
                    ],
                    [id, "kept_text", "n_words", "n_removed"],
                )

    keyed = docs.select(F.xxhash64(id, text).alias("id"), F.col(id).alias("key"), F.col(text).alias("text"))
    kind = docs.schema[id].dataType.simpleString()
    return with_runs(keyed, spans, "left").mapInArrow(
        cut, f"`{id}` {kind}, kept_text string, n_words long, n_removed long"
    )
