"""Personal data in texts: strict formats, and a boosted-tree model for what they miss.

Generators with wide patterns propose spans that may overlap. Gradient-boosted trees learn
which of them are personal data, from texts with marked spans and from a small table of
labelled forms. A threshold for each kind, set on examples that the trees haven't seen, then
selects the spans that are added. So what is found in a text doesn't depend on the other texts
that are searched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import materialize

KINDS = ["email", "ip", "card", "phone"]
EMAIL_START = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive parts keep the search linear on long runs of one character.
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WIDE = {
    "email": re.compile(r"[\w.%+-]{1,64}\s?(?:@|\(at\)|\[at\])\s?[\w-]{1,64}\s?(?:\.|\(dot\)|\[dot\])\s?\w{2,24}(?:(?:\.|\s?\(dot\)\s?|\s?\[dot\]\s?)\w{2,24}){0,8}", re.IGNORECASE),
    "ip": re.compile(
        r"(?<![\w.])[0-9]{1,3}(?:\s?[.,]\s?[0-9]{1,3}){3}(?![\w.])"
        r"|(?<![\w:.])[0-9A-Fa-f]{1,4}(?:(?::{1,3}[0-9A-Fa-f]{1,4}){2,7}|::[0-9A-Fa-f]{1,4})(?![\w:])"
    ),
    "card": re.compile(r"(?<!\w)[0-9](?:[ .-]{0,2}[0-9]){12,22}(?!\w)"),
    "phone": re.compile(r"(?<!\w)(?:\+|00)?[0-9(](?:[ ()./-]{0,3}[0-9]){6,16}(?!\w)"),
}
#: Words before a span that tell of people and hosts, or of other things with numbers.
CONTEXT = re.compile(r"mail|phone|tel|call|fax|contact|card|visa|pay|address|host|login|server|mobil|ring|appel|write|reach", re.IGNORECASE)
REFERENCE = re.compile(r"isbn|order|invoice|bill|account|number|client no|ref|version|total|konto|compte|rechnung|faktura|bestell|n[or]\.|\b(?:imo|mmsi|iban|id)\b", re.IGNORECASE)
UNIT = re.compile(r"\s?(?:kg|t|km|nm|m|eur|usd|[€$%])(?!\w)", re.IGNORECASE)
#: What stands before the words that belong to a span.
BREAK = re.compile(r"[0-9;,\n]|[.!?] (?=[^\W\d_])")
#: A wide match may run on into another number here.
JOINT = re.compile(r"(?<=[0-9])[ ()./-]{2,}(?=[0-9])")
LEAST_DIGITS = 7
SPAN = "struct<kind: int, start: int, stop: int>"
CANDIDATE = "struct<kind: int, place: int, start: int, stop: int, features: array<double>>"
LABELLED = "place string, kind int, features array<double>, label double, held_out boolean"

#: Forms by kind that are personal data, and forms that only look alike. All are made up or reserved for examples.
RIGHT_FORMS = {
    "email": [
        "anna (at) example (dot) com", "j.miller(at)mail.example.org", "info [at] example [dot] net", "office@ example.com",
        "sales @example.org", "tom_7 @ example.net", "m.lee[at]example.com", "press (at) example.org", "ina[at]example[dot]com",
        "kim.park (at) mail (dot) example (dot) org", "service(at)example(dot)net", "k.berg @ mail.example.com",
    ],
    "ip": [
        "192 . 168 . 0 . 1", "192. 168. 1. 20", "172 .16 .254 .1", "192.168. 1.20", "203 .0 .113 .9", "198.51.100 .23",
        "198. 51. 100. 7", "203.0.113 . 77", "198 . 51 . 100 . 140", "203. 0. 113. 25", "192 .0 .2 .146", "172.16 .31.8",
    ],
    "card": [
        "3782 822463 10005", "378282246310005", "4111.1111.1111.1111", "4012- 8888- 8888- 1881", "3714-496353-98431",
        "5555.5555.5555.4444", "371449635398431", "5105- 1051- 0510- 5100", "6011.1111.1111.1117", "4111  1111  1111  1111",
        "3787 344936 71000", "5555- 5555- 5555- 4444", "378734493671000", "6011  0009  9013  9424", "3787-344936-71000", "4012.8888.8888.1881",
    ],
    "phone": [
        "(212) 555-0142", "212-555-0142", "0049 30 1234567", "(415) 555 0199", "030 / 1234567", "0171 2345678", "212.555.0142",
        "646-555-0117", "(030) 123 45 67", "030-1234567", "0033 1 23 45 67 89", "0171 / 9876543", "(0171) 234-5678", "415 555-0123",
        "0044 20 7946 0018", "(646) 555-0163", "020 7946 0018", "0800 123 4567", "415.555.0136", "0161 496 0752",
        "01712345678", "0049301234567", "0304567890", "02079460018",
    ],
}
WRONG_FORMS = {
    "email": [
        "me @ home. Then", "2 kg @ 3.50", "look (at) this. It", "sold 40 @ 12.75", "meet @ noon. Bring", "tickets @ 5.00",
        "lunch @ work. Fine", "you @ school. Bye", "rows [at] 4.20", "3 @ 1.25", "party @ eight. Come", "all (at) once. So",
    ],
    "ip": [
        "1,234,567,890", "12, 14, 16, 18", "3. 4. 5. 6", "1, 2, 3, 4", "300. 400. 500. 600", "10,20,30,40", "7. 8. 9. 10", "120, 130, 140, 150",
        "12:30:45", "08:15:00", "1:2:3", "23:59:59", "1:10:100", "07:05:30", "17:45:10", "06:00:00",
        "1.5, 2.5", "999 . 120 . 4 . 700", "12. 13. 14. 15", "192,168,120,101", "21. 22. 23. 24", "512. 256. 128. 64", "8 . 9 . 10 . 11", "100,200,250,225",
    ],
    "card": [
        "4111.1111.1111.1112", "1234567890123456", "3782 822463 10006", "378282246310006", "2019 2020 2021 2022", "4012- 8888- 8888- 1882",
        "10 20 30 40 50 60 70 80", "5555555555554445", "1 2 3 4 5 6 7 8 9 10 11 12", "100 200 300 400 500", "978-3-16-148410-0", "7295016384027156",
        "100000000000009", "1690000000007", "2000 2001 2002 2008", "10 11 12 13 14 15 17", "900000000000001", "1700000000003",
    ],
    "phone": [
        "2021-05-12", "2019 2020 2021", "1234567890123456", "12.05.2021", "10 20 30 40 50", "978-3-16-148410-0", "1 2 3 4 5 6 7 8", "1999-2004",
        "4000 5000 6000", "2021-05-12 10", "1.200.300", "100 200 300 400", "12 000 000", "03/04/2020", "0.1234567", "20210512", "1990/1991",
        "52.5200 13.4050", "3.14159265", "1 000 000 000", "123456789012", "01.02.2020", "05/12/2021", "0.25 0.50 0.75", "200 300 400", "110 120 130", "7295016384027156", "123456789",
        "0123456789012345", "0045678901234567", "0987654321098765", "0300400500600700", "0012345678901234", "0765432109876543",
    ],
}
#: What a form stands in; each form comes in all of them.
FRAMES = ["{}", "it says {} there", "and then {}, as before", "The last one was {}.", "call or mail {} today", "Contact: {}"]
#: One form in so many isn't shown to the trees, but sets the thresholds.
HELD_OUT = 4
#: The trees learn from so many marked texts at most.
MARKED_ROWS = 20_000
TREES = 30


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and stop (code points) of all spans of strict format, leftmost first within a kind."""
    spans, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in EMAIL_START:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            spans.append((0, start, last))
        at = text.find("@", last)
    spans += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if 16 <= len(m[0]) and 16 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and passes_luhn(digits):
            spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def describe(text: str, kind: int, start: int, stop: int) -> list[float]:
    """Format and context of a proposed span."""
    span, before, after = text[start:stop], text[max(0, start - 24) : start], text[stop : stop + 1]
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    words = BREAK.split(before)[-1]
    return [
        float(x)
        for x in (
            kind, len(span), sum(map(len, groups)), len(groups), max(map(len, groups), default=0),
            len(groups[0]) if groups else 0, span.count("."), span.count("-"), span.count(" "), span.count("("),
            "@" in span, span.startswith("+"), span.startswith("00"), bool(CONTEXT.search(words)),
            before[-1:].isspace(), after in ",.;!?" if after else 2,
            span.count(","), ". " in span, digits[:1] or -1, len(groups[-1]) if groups else 0,
            kind == 2 and passes_luhn(digits), kind == 1 and all(int(g) <= 255 for g in groups),
            bool(REFERENCE.search(words)), any(map(str.isalpha, words)), bool(UNIT.match(text, stop)), span.count(":"), "::" in span, any(map(str.isalpha, span)), span.count("/"),
            before.endswith("(") or span.count("(") != span.count(")"), len(groups[1]) if len(groups) > 1 else 0,
        )
    ]


def readings(kind: int, match: re.Match) -> Iterator[tuple[int, int]]:
    """The match, and for a phone number its parts between joints: a list number may stand before it, or another number behind."""
    yield match.span()
    joints = list(JOINT.finditer(match[0])) if KINDS[kind] == "phone" else []
    if joints:
        starts = [match.start(), match.start() + joints[0].end() - joints[0][0].endswith("(")]
        stops = [match.start() + joint.start() for joint in joints] + [match.end()]
        for start in starts:
            for stop in stops:
                if (start, stop) != match.span() and sum(map(str.isdigit, match.string[start:stop])) >= LEAST_DIGITS:
                    yield start, stop


def propose(text: str, strict: list[tuple[int, int, int]]) -> Iterator[tuple]:
    """Kind, place, start, stop and features of the wide patterns' candidates that touch no strict span.

    Candidates of one kind and place overlap, and at most one of them can be right.
    """
    by_start = sorted((start, stop) for _, start, stop in strict)
    for kind, name in enumerate(KINDS):
        if kind == 0 and "@" not in text and "at)" not in (lower := text.lower()) and "at]" not in lower:
            continue
        first = 0
        for m in WIDE[name].finditer(text):
            while first < len(by_start) and by_start[first][1] <= m.start():
                first += 1
            near = by_start[first : first + 8]
            for start, stop in readings(kind, m):
                if not any(s[0] < stop and s[1] > start for s in near):
                    yield kind, m.start(), start, stop, describe(text, kind, start, stop)


def labelled_candidates() -> Iterator[tuple[str, int, list[float], float, bool]]:
    """Place, kind, features, label and whether it is held out, of the candidates in all labelled forms."""
    for label, forms in ((1.0, RIGHT_FORMS), (0.0, WRONG_FORMS)):
        for name, texts in forms.items():
            for k, form in enumerate(texts):
                for frame in FRAMES:
                    for kind, place, *_, features in propose(frame.format(form), []):
                        if KINDS[kind] == name:
                            yield f"{frame.format(form)}:{place}", kind, features, label, k % HELD_OUT == HELD_OUT - 1


def marked_candidates(marked: DataFrame, text: str = "text", spans: str = "spans", rows: int = MARKED_ROWS) -> DataFrame:
    """Place, kind, features, label and whether it is held out, of the candidates in texts with marked spans.

    ``spans`` lists start, end (code points, exclusive) and kind by name; a candidate is right if
    it is one of them. At most ``rows`` texts are taken, by a hash of the text. Texts without a
    list of spans are left out.
    """
    struct = "array<struct<start: int, end: int, kind: string>>"
    shape = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    texts = marked.select(F.col(text).alias("text"), shape.cast(struct).alias("spans")).dropna().distinct()
    texts = texts.orderBy(F.xxhash64("text"), "text").limit(rows).withColumn("held_out", F.pmod(F.crc32(F.encode("text", "utf-8")), F.lit(HELD_OUT)) == 0)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                right = {(s["kind"], s["start"], s["end"]) for s in row["spans"]}
                for kind, place, start, stop, features in propose(row["text"], strict_spans(row["text"])):
                    found.append((f"{row['text']}:{place}", kind, features, float((KINDS[kind], start, stop) in right), row["held_out"]))
            types = (pa.string(), pa.int32(), pa.list_(pa.float64()), pa.float64(), pa.bool_())
            columns = zip(*found, strict=True) if found else [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["place", "kind", "features", "label", "held_out"])

    return texts.mapInArrow(label, LABELLED)


def _scan(docs: DataFrame, id: str, text: str) -> DataFrame:
    kind = docs.schema[id].dataType.simpleString()
    schema = f"key long, id {kind}, strict array<{SPAN}>, candidates array<{CANDIDATE}>"
    span = pa.struct([(c, pa.int32()) for c in ("kind", "start", "stop")])
    candidate = pa.struct([(c, pa.int32()) for c in ("kind", "place", "start", "stop")] + [("features", pa.list_(pa.float64()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strict, candidates = [], []
            for value in batch.column("text"):
                content = value.as_py() or ""
                spans = strict_spans(content)
                strict.append([dict(zip(("kind", "start", "stop"), s)) for s in spans])
                fields = ("kind", "place", "start", "stop", "features")
                candidates.append([dict(zip(fields, c)) for c in propose(content, spans)])
            columns = [batch.column("key"), batch.column("id"), pa.array(strict, pa.list_(span)), pa.array(candidates, pa.list_(candidate))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "id", "strict", "candidates"])

    return docs.select(F.xxhash64(id, text).alias("key"), F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(scan, schema)


def find_personal_data(
    docs: DataFrame, id: str = "doc_id", text: str = "text", precision: float = 0.99, marked: DataFrame | None = None
) -> DataFrame:
    """``id``, strict and added of every row: lists of (kind, start, stop), by kind and start.

    Kinds are places in KINDS; start and stop count code points, stop is exclusive. strict has
    the spans of strict format, added those that the model adds; these touch no strict one.
    The model learns from ``marked`` texts, see ``marked_candidates``, beside the labelled forms.
    A kind's threshold is the lowest score from one half on at which a share of ``precision`` of
    the held-out candidates above it are right; without one, the kind gets no added spans.
    A null text is an empty one.
    """
    found = materialize(_scan(docs, id, text), "spans")
    model, threshold = fit(docs.sparkSession, precision, marked)
    needed = F.lit(None).cast("int")
    for kind, least in threshold.items():
        needed = F.when(F.col("kind") == kind, least).otherwise(needed)
    candidates = found.select("key", F.explode("candidates").alias("c")).select("key", "c.*")
    sure = _score(model, candidates).where(F.col("score") >= needed)
    best = sure.groupBy("key", "kind", "place").agg(F.max(F.struct("score", F.expr("stop - start"), "start", "stop")).alias("b"))
    added = best.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("kind", "b.start", "b.stop"))).alias("added"))
    return found.join(added, "key", "left").select(
        F.col("id").alias(id), F.array_sort("strict").alias("strict"), F.coalesce("added", F.array().cast(f"array<{SPAN}>")).alias("added")
    )


def _score(model: GBTClassificationModel, candidates: DataFrame) -> DataFrame:
    """``candidates`` with score, the model's probability in whole hundredths."""
    scored = model.transform(candidates.withColumn("vector", array_to_vector("features")))
    return scored.withColumn("score", F.floor(vector_to_array("probability")[1] * 100).cast("int"))


def fit(spark: SparkSession, precision: float, marked: DataFrame | None = None) -> tuple[GBTClassificationModel, dict[int, int]]:
    """The model of the labelled examples, and the threshold of each kind that has one."""
    labelled = spark.createDataFrame(list(labelled_candidates()), LABELLED)
    if marked is not None:
        examples = materialize(marked_candidates(marked), "examples")
        # Marked texts show how common each form is, so they alone set the thresholds of their kinds.
        known = [row.kind for row in examples.where("held_out and label = 1").select("kind").distinct().collect()]
        labelled = labelled.withColumn("held_out", F.col("held_out") & ~F.col("kind").isin(known)).unionByName(
            examples.withColumn("held_out", F.col("held_out") & F.col("kind").isin(known))
        )
    # In one order, so that reruns learn the same trees.
    labelled = labelled.coalesce(1).sortWithinPartitions(*labelled.columns)
    seen = labelled.where("not held_out").withColumn("vector", array_to_vector("features"))
    model = GBTClassifier(featuresCol="vector", maxIter=TREES, maxDepth=5, seed=1).fit(seen)
    return model, thresholds(_score(model, labelled.where("held_out")), precision)


def thresholds(scored: DataFrame, precision: float) -> dict[int, int]:
    """Per kind, the lowest score from 50 on above which a share of ``precision`` is right.

    Only the best candidate of a place counts, as only that one is added.
    """
    best = scored.groupBy("kind", "place").agg(F.max(F.struct("score", F.col("features")[1], "label")).alias("b"))
    bins = best.select("kind", "b.score", "b.label").groupBy("kind", "score").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("right"))
    counts = {(row.kind, row.score): (row.n, row.right) for row in bins.where("score >= 50").collect()}
    threshold = {}
    for kind in range(len(KINDS)):
        n = right = 0
        for score in range(100, 49, -1):
            more, more_right = counts.get((kind, score), (0, 0))
            n, right = n + more, right + more_right
            if n and right >= precision * n:
                threshold[kind] = score
    return threshold
