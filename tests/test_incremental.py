from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tidewater.plans import catalog as C
from tidewater.plans import incremental
from tidewater.session import read_table
from tidewater.sources.tables import PartedTable


def rounded(df):
    """Rows with floats cut to what doesn't depend on the order of a sum."""
    return sorted(
        str([round(v, 4) if isinstance(v, float) else v for v in r]) for r in df.collect()
    )


def test_update_equals_a_full_build_and_leaves_other_parts(spark, sf0001, tmp_path):
    since = F.lit("2024-05-11 00:00:00").cast("timestamp_ntz")
    lines, messages, docs = read_table(spark, sf0001, "mrv_reports"), C.messages(spark, sf0001), C.forecast_docs(spark, sf0001)
    registry, warehouse = C.registry_lines(spark, sf0001), str(tmp_path)
    first = messages.where(F.col("received_at") >= since).agg(F.min("seq")).first()[0]
    late = (F.col("source_file").contains("revised"), F.col("seq") >= first, F.col("fetched_at") >= since)
    # The later load comes first, so that the older one must not undo it.
    incremental.load_and_refresh(spark, warehouse, lines.where(late[0]), messages.where(late[1]), docs.where(late[2]), registry)
    older = (lines.where(~late[0]), messages.where(~late[1]), docs.where(~late[2]), registry)
    incremental.load_and_refresh(spark, warehouse, *older)
    report = incremental.load_and_refresh(
        spark, warehouse, lines.where(late[0]), messages.where(late[1]), docs.where(late[2]), registry
    ).collect()
    for mart in incremental.PARTS:
        want = getattr(C, mart)(spark, sf0001)
        got = incremental.mart_table(spark, warehouse, mart).read().select(*want.columns)
        assert rounded(got) == rounded(want), mart
        parts = {r.part: r.row_count for r in report if r.mart == mart}
        assert sum(parts.values()) == want.count()
    refreshed = {(r.mart, r.part): r.refreshed for r in report}
    years = {r[0] for r in C.raw_emissions(spark, sf0001).where(late[0]).select("reporting_period").distinct().collect()}
    assert {p for (m, p), done in refreshed.items() if m == "vessel_efficiency" and done} <= {None if y is None else str(y) for y in years}
    received = messages.where(late[1]).agg(F.min(F.to_date("received_at"))).first()[0]
    early = min(received, date(2024, 5, 11)) - timedelta(days=1)
    assert all(not done for (m, p), done in refreshed.items() if m == "vessel_voyages" and date.fromisoformat(p) < early)
    assert any(not done for (m, _), done in refreshed.items() if m == "vessel_voyages")


@pytest.mark.parametrize("kind", ["int", "string", "date"])
def test_parts_are_replaced_one_by_one(spark, tmp_path, kind):
    values = {"int": ("2020", "2021"), "string": ("a b/c=1.csv", "é%20"), "date": ("2024-05-01", "2024-05-02")}[kind]
    table = PartedTable(spark, str(tmp_path / "t"))
    assert table.read() is None
    rows = [(values[0], 1), (values[0], 1), (values[1], 2), (None, 3)]
    table.replace(spark.createDataFrame(rows, "p string, v int"), F.col("p").cast(kind))
    table.replace(spark.createDataFrame([(values[1], 5)], "p string, v int"), F.col("p").cast(kind))
    read = lambda: sorted((str(r.p), str(r.part), r.v) for r in table.read().collect())
    a, b = values
    assert read() == sorted([(a, a, 1), (a, a, 1), (b, b, 5), ("None", "None", 3)])
    table.replace(spark.createDataFrame([(None, 4)], "p string, v int"), F.col("p").cast(kind), [a, None])
    assert read() == sorted([(b, b, 5), ("None", "None", 4)])
