"""Physical plans: the band join uses an equi-join on cells, and no Python UDF runs."""

from tidewater.plans import catalog as C
from tidewater.plans import positions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_nearest_forecast_has_no_nested_loop_join(spark, sf0001):
    plan = _plan(C.vessel_voyages(spark, sf0001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_batch_jobs_run_no_python(spark, sf0001):
    for job in (positions.ship_encounters, positions.voyage_legs, positions.stage_positions):
        plan = _plan(job(spark, sf0001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_report_scan_reads_only_needed_columns(spark, sf0001):
    from tidewater.plans import emissions

    plan = _plan(emissions.hull_type_comparison(spark, sf0001))
    scans = [line for line in plan.splitlines() if "mrv_reports" in line and "FileScan" in line]
    assert scans and all("verifier_name" not in line and "doc_issue_date" not in line for line in scans)


def test_encounters_parse_messages_once(spark, sf0001):
    # Positions are gone through for the grid's width and again for the pairs.
    assert "from_json" not in positions.ship_encounters(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
