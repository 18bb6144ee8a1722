"""Learning on ship-years: a CO2-intensity model and peer-fleet clustering.

Both train with Spark ML on executors; only model parameters (coefficients,
k centroids) ever reach the driver.
"""

from __future__ import annotations


from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.efficiency import ship_years
from tidewater.session import checkpoint_root


def _positive(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) > 0)
    return cond


def usable_ship_years(efficiency: DataFrame) -> DataFrame:
    """Ship-years with positive CO2 per mile, deadweight, gross tonnage and speed."""
    return ship_years(efficiency).where(
        _positive("co2_kg_per_nm", "deadweight_tonnes", "gross_tonnage", "average_speed_knots")
    )


def co2_intensity_model(efficiency: DataFrame, model_path: str | None = None, reg_param: float = 0.01) -> DataFrame:
    """Fit log CO2 per mile on ship type and log size and speed over the years
    before the last, then predict the last year's ship-years.

    The fitted pipeline is saved to ``model_path`` when given.
    """
    rows = usable_ship_years(efficiency).select(
        "imo_number",
        "reporting_period",
        # Labels become feature names, which may not be empty.
        F.concat(F.lit("type:"), F.coalesce(F.col("ship_type"), F.lit("<none>"))).alias("_type"),
        "ship_type",
        F.log("deadweight_tonnes").alias("_ldwt"),
        F.log("gross_tonnage").alias("_lgt"),
        F.log("average_speed_knots").alias("_lspeed"),
        F.log("co2_kg_per_nm").alias("_label"),
        F.col("co2_kg_per_nm").alias("actual_kg_per_nm"),
    )
    last_year = rows.agg(F.max("reporting_period")).first()[0]
    train = rows.where(F.col("reporting_period") < F.lit(last_year))
    test = rows.where(F.col("reporting_period") == F.lit(last_year))
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="_type", outputCol="_type_idx", handleInvalid="keep"),
            OneHotEncoder(inputCol="_type_idx", outputCol="_type_vec", handleInvalid="keep", dropLast=False),
            VectorAssembler(inputCols=["_type_vec", "_ldwt", "_lgt", "_lspeed"], outputCol="_features"),
            LinearRegression(featuresCol="_features", labelCol="_label", predictionCol="_pred", regParam=reg_param),
        ]
    )
    model = pipeline.fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(test)
    return scored.select(
        "imo_number",
        "reporting_period",
        "ship_type",
        "actual_kg_per_nm",
        F.exp("_pred").alias("predicted_kg_per_nm"),
    ).where(F.col("predicted_kg_per_nm") > 0)


def cluster_points(efficiency: DataFrame) -> DataFrame:
    """Ship-year points (log10 CO2 per mile, log10 deadweight, speed / 10)."""
    return ship_years(efficiency).where(_positive("co2_kg_per_nm", "deadweight_tonnes", "average_speed_knots")).select(
        "imo_number",
        "reporting_period",
        F.log10("co2_kg_per_nm").alias("x0"),
        F.log10("deadweight_tonnes").alias("x1"),
        (F.col("average_speed_knots") / 10).alias("x2"),
    )


def _nearest(centers: list[tuple[float, float, float]]):
    """Index of the nearest centre, as a Column built from literals (k is small)."""
    cands = []
    for i, (a, b, c) in enumerate(centers):
        d = F.pow(F.col("x0") - a, 2) + F.pow(F.col("x1") - b, 2) + F.pow(F.col("x2") - c, 2)
        cands.append(F.struct(d.alias("d"), F.lit(i).alias("i")))
    return (F.least(*cands) if len(cands) > 1 else cands[0])["i"]


def efficiency_clusters(efficiency: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster ship-years into at most ``k`` peer groups and converge exactly.

    Spark ML's k-means gives the start; Lloyd rounds then continue until no
    assignment changes, so each centroid is the mean of its points and each
    point sits with a nearest centroid.
    """
    checkpoint_root(efficiency.sparkSession)
    points = cluster_points(efficiency).checkpoint(eager=True)
    n = points.count()
    if n == 0:
        return points.select(
            "imo_number", "reporting_period", F.lit(0).alias("cluster"),
            F.col("x0").alias("c_log_co2"), F.col("x1").alias("c_log_dwt"), F.col("x2").alias("c_speed"),
        )
    vec = VectorAssembler(inputCols=["x0", "x1", "x2"], outputCol="_v").transform(points)
    km = KMeans(k=min(k, n), seed=seed, featuresCol="_v", maxIter=100, tol=1e-12).fit(vec)
    centers = [tuple(float(x) for x in c) for c in km.clusterCenters()]
    while True:
        assigned = points.withColumn("cluster", _nearest(centers))
        means = assigned.groupBy("cluster").agg(F.avg("x0"), F.avg("x1"), F.avg("x2")).collect()
        new = {int(r[0]): (float(r[1]), float(r[2]), float(r[3])) for r in means}
        before, centers = centers, [new[i] for i in sorted(new)]
        # An emptied cluster shifts the numbers of those after it, so go on then.
        if len(before) == len(centers) and points.where(_nearest(before) != _nearest(centers)).isEmpty():
            break
    assigned = points.withColumn("cluster", _nearest(centers))
    lookup = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centers])
    return assigned.select(
        "imo_number",
        "reporting_period",
        F.col("cluster").cast("int").alias("cluster"),
        lookup[F.col("cluster")][0].alias("c_log_co2"),
        lookup[F.col("cluster")][1].alias("c_log_dwt"),
        lookup[F.col("cluster")][2].alias("c_speed"),
    )
