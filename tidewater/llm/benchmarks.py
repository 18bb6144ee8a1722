"""Benchmark items that leaked into documents, found as templates.

Numbers, units and names become typed placeholders, so a question that was copied with
other values keeps its template. Windows of template words are joined by hash. A match
also needs consistent slots: places that hold one value in the item hold one value in the
document, and places with different values hold different ones. A window of mostly
placeholders says too little as a template, so only its exact copies match.

Many items begin with the same instruction, which clean documents may quote as well. Windows
that many items hold are therefore set aside before the join, with those that mostly overlap them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.text import BLANK, BYTE_CODES, SpanHashes, mix, pieces, row_of, signed, token_spans, word_codes
from tidewater.session import materialize

NUMBER, UNIT, NAME = mix(np.arange(1, 4, dtype=np.uint64))
#: Units of measure and currency that may follow a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb lbs ml l s sec min h hr hrs hz khz mhz v w kw kwh j kj n pa kpa "
    "meter meters metre metres kilometer kilometers kilometre kilometres mile miles inch inches foot feet yard yards "
    "gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "dollar dollars cent cents euro euros usd eur gbp percent degrees"
).split()

_ALL = np.arange(256)
DIGIT = (_ALL >= 48) & (_ALL <= 57)
CAPITAL = (_ALL >= 65) & (_ALL <= 90)
SMALL = (_ALL >= 97) & (_ALL <= 122) | (_ALL >= 128)
WORD = DIGIT | CAPITAL | SMALL
JOINS_DIGITS = np.isin(_ALL, np.frombuffer(b".,:/", np.uint8))
CARRIES_ON = SMALL | (_ALL == ord(","))
FOLDED = BYTE_CODES[np.where(CAPITAL, _ALL + 32, _ALL)]

#: Words of the shortest item that is found anywhere in a text. A shorter one, which ordinary sentences may
#: hold by chance, is found where its exact words stand between ENDS.
SHORTEST = 5
ENDS = np.isin(_ALL, np.frombuffer(b".!?:;\"\n\r", np.uint8))
#: 64-bit words of the filter that spares documents' windows the join; its size doesn't depend on the data.
FILTER_WORDS = 1 << 18
#: Stands in for the slots of a window that is joined by its own words and values.
EXACT = "="


#: Ways to read a window's first word, as code, placeholder mark and places where it may be read so.
Reading = tuple[np.ndarray, np.ndarray, np.ndarray]


def template(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[Reading], np.ndarray, np.ndarray]:
    """Template code, own code and placeholder mark of each word, its readings, each row's first word, and edges.

    An edge is a word that begins a row or comes after one of ENDS; the end of the last word is one, too.

    Words are letters and digits, Latin letters case folded; punctuation only counts inside a number. A
    capitalised word after a small letter or comma and a blank is a name. Where a window begins, the text
    before it may differ from copy to copy, so its first word is read in every way that it has on its
    own: as it stands, as a name if it is capitalised, and as a unit if it is one.
    """
    padded = np.concatenate([[0, 0], data, [0]]).astype(np.uint8)
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    joins = JOINS_DIGITS[data] & DIGIT[padded[1:-2]] & DIGIT[padded[3:]] & ~edge[:-1] & ~edge[1:]
    starts, ends, at = token_spans(WORD[data] | joins, bounds)
    folded = fold_latin(data)
    accented_capital = np.pad(folded != data, (2, 3))
    own = word_codes(folded, starts, ends, FOLDED)
    digits = np.insert(np.cumsum(DIGIT[data]), 0, 0)
    number = digits[ends] > digits[starts]
    after_number = np.insert(number[:-1], 0, False) if len(number) else number
    after_number[at[:-1][at[:-1] < len(starts)]] = False
    measure = ~number & np.isin(own, UNIT_CODES)
    unit = after_number & measure
    within = starts - bounds[row_of(starts, bounds)] >= 2
    capitalised = ~number & (ends > starts + 1) & CAPITAL[data[starts]] & SMALL[padded[starts + 3]]
    capitalised &= ~accented_capital[starts + 4]
    name = within & ~unit & capitalised & BLANK[padded[starts + 1]] & CARRIES_ON[padded[starts]]
    name &= ~accented_capital[starts]
    codes = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, own)))
    always = np.ones(len(own), bool)
    readings = [(np.where(number, NUMBER, own), number, always)]
    readings += [(np.full(len(own), code), always, may) for code, may in ((NAME, capitalised), (UNIT, measure))]
    passed = np.insert(np.cumsum(ENDS[data]), 0, 0)
    edges = np.ones(len(starts) + 1, bool)
    edges[1:-1] = passed[starts[1:]] > passed[ends[:-1]]
    edges[at] = True
    return codes, own, number | unit | name, readings, at, edges


def fold_latin(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with accented capitals (two bytes, U+00C0 to U+00DE) made small."""
    second = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = second[(data[second] <= 0x9E) & (data[second] != 0x97)]
    data = data.copy()
    data[capital] += 0x20
    return data


def _unit_codes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    starts, ends, _ = token_spans(WORD[data], np.array([0, len(data)]))
    return word_codes(data, starts, ends, FOLDED)


UNIT_CODES = _unit_codes()


def slot_pattern(values: np.ndarray) -> str:
    """Which slots hold equal values: each slot as the place of the first one with its value."""
    _, first, which = np.unique(values, return_index=True, return_inverse=True)
    return ",".join(map(str, first[which]))


def template_windows(texts: DataFrame, window: int, literal_share: float, wanted: np.ndarray | None = None) -> DataFrame:
    """The template windows of texts (id, text): id, start (word), window (hash), slots (pattern), words (hash as they stand).

    Without ``wanted``, a filter by hash, texts are benchmark items: one that is shorter than
    ``window`` is a window as a whole. With it, texts are documents
    and may hold windows of all these lengths. A window comes once for each reading of its first
    word. One with fewer than ``literal_share`` plain words has the hash of its own words and
    values instead, and EXACT for slots, and so has one of fewer than SHORTEST words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            for first, data, bounds in pieces(batch.column("text")):
                codes, own, slot, readings, at, edges = template(data, bounds)
                hashes, exact, slots = SpanHashes(codes), SpanHashes(own), np.insert(np.cumsum(slot), 0, 0)
                row_end, length = (np.repeat(x, np.diff(at)) for x in (at[1:], np.diff(at)))
                rows, places, windows, patterns, words = [], [], [], [], []
                for size in range(1, window + 1):
                    rest = hashes.grams(size - 1)[1:]
                    count = len(rest)
                    fits = np.arange(count) + size <= row_end[:count]
                    if bits is None and size < window:
                        fits &= length[:count] == size
                    if size < SHORTEST:
                        fits &= edges[:count] & edges[size : count + size]
                    plain = size - (slots[size:] - slots[1 : count + 1])
                    for k, (code, filled, may) in enumerate(readings):
                        grams = mix(code[:count] + rest)
                        good, vague = fits & may[:count], (plain - filled[:count] < literal_share * size) | (size < SHORTEST)
                        if k == 0:
                            start = np.flatnonzero(good & vague)
                            grams[start] = exact.of(start, start + size)
                        else:
                            good &= ~vague
                        if bits is not None:
                            word = bits[(grams >> np.uint64(6)) % np.uint64(FILTER_WORDS)]
                            good &= (word >> (grams & np.uint64(63)) & np.uint64(1)).astype(bool)
                        start = np.flatnonzero(good)
                        row = row_of(start, at)
                        rows.append(first + row)
                        places.append(start - at[row])
                        windows.append(grams[start])
                        words.append(exact.of(start, start + size))
                        for i in start.tolist():
                            values = own[i : i + size][np.append(filled[i], slot[i + 1 : i + size])]
                            patterns.append(EXACT if vague[i] else slot_pattern(values))
                ids = batch.column("id").take(pa.array(np.concatenate(rows)))
                windows, words = (pa.array(signed(np.concatenate(x))) for x in (windows, words))
                start = pa.array(np.concatenate(places).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [ids, start, windows, pa.array(patterns, pa.string()), words], ["id", "start", "window", "slots", "words"]
                )

    return texts.mapInArrow(find, f"id {texts.schema['id'].dataType.simpleString()}, start int, window long, slots string, words long")


def telling_windows(windows: DataFrame, shared: int, window: int) -> DataFrame:
    """The windows that tell an item from others: not held by over ``shared`` items, nor half in one that is.

    Items without such a window, as those made from one template with other values, keep the
    ones farthest from a common window, and of these the rarest.
    """
    held = windows.groupBy("window", "slots").agg(F.count_distinct("id").alias("items"))
    places = windows.join(held, ["window", "slots"]).groupBy("id", "start").agg(F.max("items").alias("items"))
    common = F.when(F.col("items") > shared, F.col("start"))
    item = Window.partitionBy("id")
    before = F.last(common, True).over(item.orderBy("start").rowsBetween(Window.unboundedPreceding, 0))
    after = F.first(common, True).over(item.orderBy("start").rowsBetween(0, Window.unboundedFollowing))
    half = F.lit((window + 1) // 2)
    # least() skips nulls, so a window without a common one on either side is half a window away.
    away = F.least(half, F.col("start") - before, after - F.col("start"))
    places = places.withColumn("away", away)
    rank = F.struct(-F.col("away"), F.when(F.col("away") < half, F.col("items")).otherwise(0))
    best = places.withColumn("rank", rank).withColumn("best", F.min("rank").over(item)).where("rank = best")
    return windows.join(best.select("id", "start"), ["id", "start"], "left_semi")


def window_filter(windows: DataFrame) -> np.ndarray:
    """FILTER_WORDS x 64 bits, set at the place of each window's hash."""
    word = F.pmod(F.shiftrightunsigned("window", 6), F.lit(FILTER_WORDS)).alias("word")
    bit = F.expr("shiftleft(1L, cast(window & 63 as int))")
    table = windows.groupBy(word).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(FILTER_WORDS, np.uint64)
    bits[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return bits


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    literal_share: float = 0.5,
    shared: int = 5,
) -> DataFrame:
    """``id``, ``item`` and n_windows: how many different windows of a benchmark item a document holds.

    Documents that hold none are not listed. An item without words matches nothing. What over
    ``shared`` different items have in common counts as an instruction and is no leak of any
    of them. Rows that share an id count as one document.
    """
    # Repeated items are searched once.
    items = benchmark.select(F.col(item).alias("item"), F.xxhash64(item_text).alias("id"), F.col(item_text).alias("text"))
    found = materialize(template_windows(items.select("id", "text").dropDuplicates(["id"]), window, literal_share), "templates")
    telling = materialize(telling_windows(found, shared, window).drop("start").distinct(), "telling")
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    held = template_windows(texts, window, literal_share, window_filter(telling)).select("id", "window", "slots").distinct()
    pairs = held.join(telling.withColumnRenamed("id", "item_key"), ["window", "slots"])
    pairs = pairs.join(items.select("item", F.col("id").alias("item_key")).distinct(), "item_key")
    return pairs.groupBy(F.col("id").alias(id), F.col("item").alias(item)).agg(F.count_distinct("words").alias("n_windows"))
