"""Data checks on small relations with known violations."""

import json

import pytest

from tidewater.functions.labels import SEA_STATES
from tidewater.operators import quality
from tidewater.sources.registry import load_registry

# Made up for the test: rows that break each check in a known way.
EMISSIONS = [
    ("1234567", 2023, 5.0), (None, 2023, 1.0), ("12345AB", None, 0.0), ("-123456", 2020, -1.0), ("123", 2020, None), (" 123456", 2021, 1.0),
]
REGISTRY = [("1", True), ("1", None), ("2", False), (None, True), (None, False), ("3", True), ("3", True), ("3", True)]
WEATHER = [(SEA_STATES[0], "t"), (None, "t"), ("Wavy", None), ("none", "t")]


def test_registry_lines_keep_their_text(spark):
    lines = spark.createDataFrame([(" 9 ", "TRUE", "x"), (None, "", None)], "IMO_Number string, has_X_bow string, extra string")
    got = [(r.imo_number, r.has_x_bow, r.owner) for r in load_registry(lines).collect()]
    assert got == [(" 9 ", "TRUE", None), (None, "", None)]
