import re

from tidewater.functions.text import NUMBER_PATTERN
from tidewater.session import read_table
from tidewater.sources.report_sheets import HEADERS, NUMBERS, load_report_sheets

SCHEMA = "row_id long, source_file string, row_number int, cells array<string>"


def expected(rows):
    out, sheets = [], {}
    for row in sorted(rows, key=lambda r: (r[2], r[0])):
        sheets.setdefault(row[1], []).append(row)
    for name, sheet in sheets.items():
        at = 0 if sheet[0][3] and "IMO" in (sheet[0][3][0] or "") else 2
        header = [(h or "").strip() for h in sheet[at][3]] if len(sheet) > at else []
        for row_id, _, _, cells in sheet[at + 1 :]:
            line = [row_id, name]
            for column, names in HEADERS.items():
                place = min((header.index(n) for n in names if n in header), default=len(cells))
                text = (cells[place] if place < len(cells) else None) or None
                if column in NUMBERS or column == "reporting_period":
                    text = float(text) if text and re.search(NUMBER_PATTERN, text) else None
                    if column == "reporting_period":
                        text = int(text) if text is not None and text == int(text) else None
                line.append(text)
            out.append(tuple(line))
    return sorted(out)


def test_landed_workbooks_equal_reading_them_one_by_one(spark, sf001):
    rows = read_table(spark, sf001, "report_sheets")
    want = expected([tuple(r) for r in rows.select("row_id", "source_file", "row_number", "cells").collect()])
    got = load_report_sheets(rows).collect()
    assert sorted(map(tuple, got)) == want and len(want) > 100
    assert all(any(getattr(r, c) is not None for r in got) for c in HEADERS)


def test_odd_workbooks(spark):
    header = ["IMO Number ", None, "Ship Type", "Ship type", "Total CO₂ emissions [m tonnes]"]
    rows = [
        (1, "plain", 1, header), (2, "plain", 2, ["1", "x", "", "b", "1,000"]), (3, "plain", 3, ["2"]), (4, "plain", 3, []),
        (5, "banner", 1, ["Report of IMO-less ships"]), (6, "banner", 2, ["1", "x"]),
        (7, "below", 1, [None]), (8, "below", 2, []), (9, "below", 3, header), (10, "below", 4, ["3", "x", " a ", "b", "7.5"]),
        (11, "short", 1, ["Banner"]), (12, "short", 2, ["only"]),
    ]
    got = {r.row_id: (r.imo_number, r.ship_type, r.total_co2_emissions_mt) for r in load_report_sheets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {2: ("1", None, None), 3: ("2", None, None), 4: (None, None, None), 6: (None, None, None), 10: ("3", " a ", 7.5)}
