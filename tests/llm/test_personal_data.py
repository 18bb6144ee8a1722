import random
import re

from tidewater.llm.personal_data import KINDS, find_personal_data, passes_luhn, propose, strict_spans

# All addresses and numbers in this file are made up for the tests.
PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    valid = [
        lambda m: True,
        lambda m: all(int(p) <= 255 for p in m[0].split(".")),
        lambda m: 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m)),
        lambda m: 8 <= len(digits(m)) <= 15,
    ]
    return [(k, *m.span()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if valid[k](m)]


def test_strict_spans_equal_plain_patterns():
    rng = random.Random(8)
    pieces = ["a", "é", ".", "@", "b-c", "1", "25", "300", "0", " ", "-", "+", "(", "4111 1111 1111 1111", "10.0.0.7", "x@y.zz", "+49 30 1234567"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randrange(14)))
        assert strict_spans(text) == plain_spans(text), text


def test_long_runs_take_no_quadratic_time():
    for run in ("1" * 300_000, "a" * 300_000, "1." * 150_000, "@" * 300_000, "+1" * 100_000, "1 " * 150_000):
        strict_spans(run)


def test_model_adds_spans_that_look_alike_and_keeps_the_strict_ones(spark):
    rng = random.Random(1)
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    rows = []
    for i in range(1500):
        kind = i % 4
        phone = f"({number(3)}) {number(3)}-{number(4)}"
        text = ["call +1 " + phone, "order " + number(9), f"write to u{number(2)}@mail.example.com now", "the end"][kind]
        rows.append((i, "é " + text + " and so on", "x"))
    rows += [(5000, None, None), (5001, "", None), (5002, "u77(at)mail.example.com", None), (0, rows[0][1], "x")]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, strict string")).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    texts = {r[0]: r[1] or "" for r in rows}
    for r in got:
        assert [tuple(s) for s in r.strict] == plain_spans(texts[r.doc_id])
        assert all(s.kind in range(len(KINDS)) and 0 <= s.start < s.stop <= len(texts[r.doc_id]) for s in r.added)
        assert r.doc_id >= 5000 or r.doc_id % 4 != 3 or not r.added


def test_model_adds_forms_that_the_strict_formats_miss(spark):
    right = {
        "email": ["lou.hart (at) example (dot) edu", "desk[at]mail.example.com"],
        "ip": ["192 .0 .2 .201"],
        "card": ["3714 496353 98431"],
        "phone": ["(312) 555-0188", "0151 7654321"],
    }
    wrong = ["them @ home. Later", "11, 13, 17, 19", "4222222222222222", "2018-11-30", "0444333222111000", "500 600 700"]
    rows = [(kind, f"you may use {form} for it") for kind, forms in right.items() for form in forms]
    rows += [("", f"you may use {form} for it") for form in wrong]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id string, text string"), id="text").collect()
    added = {(KINDS[s.kind], r.text[s.start : s.stop]) for r in got for s in r.added}
    assert added == {(kind, form) for kind, forms in right.items() for form in forms}
    assert not any(r.strict for r in got)


def test_rare_kinds_are_added_beside_many_number_tables(spark):
    rows = [(i, "100 200 300 400; " * 100) for i in range(300)] + [(300, "or lou.hart (at) example (dot) edu")]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).where("size(added) > 0").collect()
    assert [(r.doc_id, [tuple(s) for s in r.added]) for r in got] == [(300, [(0, 3, 34)])]


def test_texts_without_candidates_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "nothing here")], "doc_id long, text string")
    assert [(r.strict, r.added) for r in find_personal_data(docs).collect()] == [([], [])]
    assert find_personal_data(docs.limit(0)).count() == 0


def test_learns_from_marked_texts(spark):
    # The messages are made up: numbers after "cabin line" are phone numbers, those after "crate" aren't.
    rng = random.Random(5)
    texts = []
    for i in range(400):
        number = f"0{rng.randrange(10**8, 10**9)}"
        lead = "Call the cabin line " if i % 2 else "Order crate "
        marked = [(len(lead), len(lead) + len(number), "phone")] if i % 2 else []
        texts.append((lead + number, marked))
    texts += [(None, []), ("", None), texts[0]]
    marked = spark.createDataFrame(texts, "text string, spans array<struct<start: int, end: int, kind: string>>")
    docs = spark.createDataFrame(
        [(1, "é Call the cabin line 0612345678"), (2, "Order crate 0612345678")], "doc_id int, text string"
    )
    got = {r.doc_id: [tuple(s) for s in r.added] for r in find_personal_data(docs, marked=marked).collect()}
    assert got == {1: [(3, 22, 32)], 2: []}


def test_numbers_beside_list_numbers_are_proposed_alone():
    text = "(2) 0612345678. (3) 0612345679"
    proposed = {text[start:stop] for kind, _, start, stop, _ in propose(text, []) if KINDS[kind] == "phone"}
    assert {"0612345678", "0612345679"} <= proposed
