"""Held-out and law checks for the model, clustering and approximate queries."""

import math

import pandas as pd
from pyspark.sql import functions as F
from tidewater.operators import models
from tidewater.plans import catalog as C


def test_intensity_model_beats_type_median(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.1"
    vessel = C.vessel_efficiency(spark, root)
    out = models.co2_intensity_model(vessel, str(tmp_path / "model")).toPandas()
    usable = models.usable_ship_years(vessel).select("reporting_period", "ship_type", "co2_kg_per_nm").toPandas()
    last = usable["reporting_period"].max()
    train = usable[usable["reporting_period"] < last]
    medians = train.groupby(train["ship_type"].fillna("\0"))["co2_kg_per_nm"].median()
    overall = train["co2_kg_per_nm"].median()
    base = out["ship_type"].fillna("\0").map(medians).fillna(overall)
    model_err = (out["predicted_kg_per_nm"] / out["actual_kg_per_nm"]).map(math.log).abs().mean()
    base_err = (base / out["actual_kg_per_nm"]).map(math.log).abs().mean()
    assert len(out) > 0 and (out["reporting_period"] == last).all()
    assert model_err <= 0.8 * base_err, (model_err, base_err)
    assert (tmp_path / "model").exists()


def test_clusters_are_converged(spark, sf001):
    vessel = C.vessel_efficiency(spark, sf001)
    out = models.efficiency_clusters(vessel, k=6).toPandas()
    points = models.cluster_points(vessel).toPandas()
    df = out.merge(points, on=["imo_number", "reporting_period"])
    centres = df.groupby("cluster")[["c_log_co2", "c_log_dwt", "c_speed"]].first()
    assert len(centres) <= 6
    means = df.groupby("cluster")[["x0", "x1", "x2"]].mean()
    assert ((means.to_numpy() - centres.to_numpy()).__abs__() <= 1e-6).all()
    for _, r in df.iterrows():
        d = ((centres.to_numpy() - r[["x0", "x1", "x2"]].to_numpy(dtype=float)) ** 2).sum(axis=1)
        own = d[list(centres.index).index(r["cluster"])]
        assert own <= d.min() + 1e-12
