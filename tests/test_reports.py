from tidewater.operators.staging import stage_emissions
from tidewater.sources.emission_reports import ingest_emission_reports, read_report_files


def test_published_headers_load_and_a_broken_year_is_skipped(spark, tmp_path):
    # Made-up report files; the second one is broken on purpose.
    header = "IMO Number,Name,Ship type,Reporting Period,Total fuel consumption [m tonnes],Total CO₂ emissions [m tonnes],A,Distance travelled [n miles]"
    (tmp_path / "eu_mrv_2021.csv").write_text(f"{header}\n9000001,Tern,Ferry,2021,100.5,320.25,Yes,4000\n")
    (tmp_path / "eu_mrv_2020.csv").write_text("server error\ntry again later\n")
    raw = ingest_emission_reports(read_report_files(spark, str(tmp_path)))
    row = raw.first()
    assert raw.count() == 1 and row.monitoring_method_a is True
    assert (row.a_total_fuel_consumption_mt, row.total_co2_emissions_mt, row.distance_travelled_nm) == (100.5, 320.25, 4000.0)
    staged = stage_emissions(raw).first()
    assert (staged.imo_number, staged.vessel_name, staged.reporting_period) == ("9000001", "Tern", 2021)
