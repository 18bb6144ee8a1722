"""Table sinks: replace, append, upsert and a merge-on-read log for streams.

Plain Parquet folders, laid out so that a failed write never damages what
readers see:

- ``VersionedTable`` writes every replacement into a new ``version=<n>``
  folder. Spark's commit protocol only publishes a folder's files when the job
  commits, and readers pick the highest version that has rows, so a failed write
  or an empty input leaves the previous version readable.
- ``BatchLog`` is the sink of streaming jobs: each micro-batch is written to
  ``batch=<id>``, overwriting that folder, so a batch replayed after a restart
  replaces its own output instead of adding to it. Readers resolve the rows
  of a key to the newest one (merge on read), which avoids rewriting the table
  for every micro-batch.
- ``PartedTable`` holds parts, such as report files or days, that are replaced on their own:
  loading a part again replaces it, and leaves all others as they are.
"""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.session import checkpoint_root


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was ever written there.

    Any other failure is raised: a table that can't be listed is not a missing one.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def among(column: Column, values: Iterable) -> Column:
    """Whether ``column`` is one of ``values``; null is a value like any other."""
    values = list(values)
    known = F.coalesce(column.isin([v for v in values if v is not None]), F.lit(False))
    return known | column.isNull() if None in values else known


class VersionedTable:
    """A Parquet table replaced atomically by writing a new version folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def current_version(self) -> int | None:
        """The highest version that has rows."""
        rows = read_if_written(self.spark, self.path)
        return None if rows is None else rows.agg(F.max("version")).first()[0]

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return self.spark.read.parquet(f"{self.path}/version={version}")

    def replace(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the new contents; returns rows written (0 leaves the table as is)."""
        version = max(int(time.time() * 1000), (self.current_version() or 0) + 1)
        target = f"{self.path}/version={version}"
        written = _write_counted(df, target, "overwrite", partition_by)
        return written

    def upsert(self, df: DataFrame, key: list[str], order: list[str]) -> int:
        """Merge ``df`` into the table: per key the row with the greatest ``order`` wins.

        Writes a new version holding the merged rows; returns rows in the table
        after the merge. An empty input leaves the table unchanged.
        """
        merged = df if not self.exists() else self.read().unionByName(df)
        winner = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in df.columns if c not in key + order]))
        resolved = merged.groupBy(*key).agg(winner.alias("_w")).select(*key, "_w.*").select(*df.columns)
        # The merged rows read the current version, so cut the lineage before writing
        # the next one; the checkpoint lives in the shared checkpoint folder.
        checkpoint_root(self.spark)
        resolved = resolved.checkpoint(eager=True)
        return self.replace(resolved)


def _write_counted(df: DataFrame, target: str, mode: str, partition_by: list[str] | None) -> int:
    """Write ``df`` and return the rows written, counted during the write itself."""
    obs = Observation("rows_written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("n"))
    writer = observed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return int(obs.get["n"])


class BatchLog:
    """Merge-on-read sink for micro-batches, idempotent per batch id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write_batch(self, df: DataFrame, batch_id: int) -> int:
        """Write one micro-batch, replacing any earlier attempt of the same batch."""
        return _write_counted(df, f"{self.path}/batch={batch_id}", "overwrite", None)

    def read_all(self, schema: StructType) -> DataFrame:
        """All rows with their ``batch``; none, of the given schema, before the first batch."""
        rows = read_if_written(self.spark, self.path)
        return self.spark.createDataFrame([], schema).withColumn("batch", F.lit(0)) if rows is None else rows

    def read_latest(self, schema: StructType, key: list[str], order: list[str] | None = None) -> DataFrame:
        """Per key, the row of the greatest ``order`` (default: the newest batch).

        An aggregate of ``max(struct(order, batch, ...))``, which combines
        map-side, so a key with many versions is reduced before the shuffle.
        """
        rows = self.read_all(schema)
        order = list(order or [])
        rest = [c for c in rows.columns if c not in key and c not in order and c != "batch"]
        best = F.max(F.struct(*order, "batch", *rest)).alias("_w")
        data_cols = [c for c in rows.columns if c != "batch"]
        return rows.groupBy(*key).agg(best).select(*key, *[F.col(f"_w.{c}").alias(c) for c in order + rest]).select(*data_cols)


class PartedTable:
    """A Parquet table whose parts are replaced one by one, laid out as ``part=<p>/version=<n>``.

    A part may be null. Readers see each part's newest version; parts are few enough to list.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def replace(self, df: DataFrame, part: Column, parts: Iterable[str | None] = ()) -> None:
        """Replace the parts that ``df`` has rows of, and empty those of ``parts`` that it has none of."""
        rows = df.withColumn("part", part.cast("string")).withColumn("is_row", F.lit(True))
        named = self.spark.createDataFrame([(p,) for p in parts], "part string").withColumn("is_row", F.lit(False))
        rows = rows.unionByName(named, allowMissingColumns=True).withColumn("version", F.lit(time.time_ns() // 1000))
        rows.write.mode("append").partitionBy("part", "version").parquet(self.path)

    def read(self) -> DataFrame | None:
        """All rows with their ``part`` as text, or None if nothing was ever written."""
        rows = read_if_written(self.spark, self.path)
        if rows is None:
            return None
        rows = rows.withColumn("part", F.col("part").cast("string"))
        newest: dict[int, list[str | None]] = {}
        for r in rows.groupBy("part").agg(F.max("version").alias("version")).collect():
            newest.setdefault(r.version, []).append(r.part)
        current = F.lit(False)
        for version, parts in newest.items():
            current |= (F.col("version") == version) & among(F.col("part"), parts)
        return rows.where(current & F.col("is_row")).drop("version", "is_row")


class AppendTable:
    """An append-only Parquet table; each append commits atomically as one job."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def append(self, df: DataFrame) -> int:
        """Append ``df`` by column name; returns rows written (an empty input adds none)."""
        return _write_counted(df, self.path, "append", None)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)
