"""Data checks on staging and mart rows.

Each check counts violating rows; an empty count is a pass. All checks on one
relation run as a single aggregate pass over it (``count_if`` per check), and
the per-relation results are unpivoted into one report row per check.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.labels import SEA_STATES

# 32-bit integer range for the IMO check.
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _condition(check: str, column: str, args) -> Column | None:
    """The violation condition of one row check (``unique`` has none)."""
    c = F.col(column)
    if check == "not_null":
        return c.isNull()
    if check == "positive_co2":
        return c <= 0
    if check == "valid_imo":
        # Seven characters spelling a whole number in 32-bit range; NULL passes.
        as_int = F.when(c.rlike(r"^\s*[+-]?[0-9]+\s*$"), c.try_cast("long"))
        bad = (F.length(c) != 7) | as_int.isNull() | (as_int < INT_MIN) | (as_int > INT_MAX)
        return c.isNotNull() & bad
    if check == "accepted_values":
        return c.isNotNull() & ~c.isin(list(args))
    if check == "unique":
        return None
    raise ValueError(f"unknown check {check}")


# relation -> checks (check name, column, arguments), in report order.
CHECKS: list[tuple[str, list]] = [
    (
        "stage_emissions",
        [
            ("not_null", "imo_number", None),
            ("not_null", "reporting_period", None),
            ("not_null", "total_co2_emissions_mt", None),
            ("positive_co2", "total_co2_emissions_mt", None),
            ("valid_imo", "imo_number", None),
        ],
    ),
    ("stage_positions", [("not_null", "mmsi", None)]),
    ("stage_weather", [("not_null", "forecast_time", None), ("accepted_values", "sea_state", tuple(SEA_STATES))]),
    ("stage_registry", [("not_null", "imo_number", None), ("not_null", "has_x_bow", None), ("unique", "imo_number", None)]),
    ("vessel_efficiency", [("not_null", "imo_number", None), ("not_null", "reporting_period", None)]),
    ("fleet_overview", [("not_null", "ship_type", None), ("not_null", "reporting_period", None)]),
    ("vessel_voyages", [("not_null", "mmsi", None)]),
    ("weather_conditions", [("not_null", "region", None), ("not_null", "forecast_date", None)]),
]


def relation_report(spark: SparkSession, relation: str, df: DataFrame, checks: list) -> DataFrame:
    """One row per check of one relation, with its violations."""
    parts = []
    built = [(n, c, _condition(n, c, a)) for n, c, a in checks]
    row_checks = [(n, c, cond) for n, c, cond in built if cond is not None]
    if row_checks:
        agg = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(row_checks)])
        stack = ", ".join(
            f"'{n}', '{c}', c{i}" for i, (n, c, _) in enumerate(row_checks)
        )
        parts.append(
            agg.selectExpr(f"stack({len(row_checks)}, {stack}) as (check_name, column_name, violations)")
        )
    for name, column, cond in built:
        if cond is None:
            dup = (
                df.where(F.col(column).isNotNull())
                .groupBy(column)
                .count()
                .where("count > 1")
                .agg(F.count(F.lit(1)).alias("violations"))
            )
            parts.append(dup.select(F.lit(name).alias("check_name"), F.lit(column).alias("column_name"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.lit(relation).alias("relation"),
        "check_name",
        "column_name",
        F.col("violations").cast("long").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


FAILED_SCHEMA = "relation string, check_name string, column_name string, value string, record string"


def violating_rows(relation: str, df: DataFrame, checks: list) -> DataFrame:
    """One row per check and row of ``df`` that violates it, the whole row as JSON in ``record``.

    All row checks run in one pass. For ``unique``, all rows of a repeated value violate it.
    """
    record = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})

    def finding(check: str, column: str) -> Column:
        text = F.col(column).cast("string").alias("value")
        return F.struct(F.lit(check).alias("check_name"), F.lit(column).alias("column_name"), text)

    row_checks = [(c, column, _condition(c, column, args)) for c, column, args in checks if c != "unique"]
    findings = F.array(*[F.when(broken, finding(c, column)) for c, column, broken in row_checks])
    parts = [df.select(F.explode(F.array_compact(findings)).alias("f"), record.alias("record"))] if row_checks else []
    for check, column, _ in checks:
        if check == "unique":
            repeated = df.groupBy(column).count().where("count > 1").select(column)
            parts.append(df.join(repeated, column, "left_semi").select(finding(check, column).alias("f"), record.alias("record")))
    return reduce(DataFrame.union, parts).select(F.lit(relation).alias("relation"), "f.*", "record")


def quality_report(spark: SparkSession, relations: Mapping[str, Callable[[], DataFrame] | DataFrame]) -> DataFrame:
    """Eighteen check rows over the named relations (DataFrames or thunks)."""
    reports = []
    for relation, checks in CHECKS:
        df = relations[relation]
        df = df() if callable(df) else df
        reports.append(relation_report(spark, relation, df, checks))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def enforce(report: DataFrame) -> DataFrame:
    """Fail when any check has violations; returns the report otherwise."""
    failed = report.where(~F.col("passed")).collect()
    if failed:
        names = ", ".join(f"{r.relation}.{r.check_name}({r.column_name})={r.violations}" for r in failed)
        raise RuntimeError(f"data checks failed: {names}")
    return report
