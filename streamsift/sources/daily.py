"""A Parquet table with one folder per day, so that loading a day reads that day alone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NO_DAY = "__HIVE_DEFAULT_PARTITION__"


class DailyTable:
    """The table at ``path``; ``columns`` besides ``day`` are those of the rows it was created with."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def create(self, rows: DataFrame) -> None:
        """Write ``rows``, which have a date column ``day``, as a new table.

        Rows are gathered by day before the write, so a day gets few files; days with very many rows are split.
        """
        rows.hint("rebalance", "day").write.partitionBy("day").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows, ``day`` first."""
        rows = spark.read.option("basePath", self.path).parquet(self.path)
        return rows.select(F.col("day").cast("date").alias("day"), *[c for c in rows.columns if c != "day"])

    def load(self, spark: SparkSession, day: dt.date | None) -> DataFrame:
        """The rows of one day; ``None`` stands for rows without a day."""
        return self.read(spark).where(F.col("day").eqNullSafe(F.lit(day).cast("date")))

    def load_days(self, spark: SparkSession, days: DataFrame) -> DataFrame:
        """The rows of the days in ``days`` (column day), whose folders alone are read.

        The list holds each day once, and a calendar has few, so it is small enough to send to every task.
        Spark skips folders only where the list itself is filtered; the filter here passes every date.
        """
        wanted = days.where("day >= DATE'0001-01-01'").select("day").distinct()
        return self.read(spark).join(F.broadcast(wanted), "day", "left_semi")

    def rebuild(self, rows: DataFrame, day: dt.date | None) -> None:
        """Replace one day by its rows in ``rows``; the other days stay as they are."""
        own = rows.where(F.col("day").eqNullSafe(F.lit(day).cast("date"))).drop("day")
        own.write.mode("overwrite").parquet(f"{self.path}/day={day or NO_DAY}")
