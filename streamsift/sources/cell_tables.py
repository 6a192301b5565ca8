"""Wide-column cell tables in the session catalog.

A cell table is a Parquet table of cells partitioned by column family.  Its
families are fixed when it is created and kept as a table property;
qualifiers stay open, as in any wide-column store.  A put naming a family
the table does not declare fails before anything is written.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FAMILIES_PROPERTY = "cell.families"
# Column order of a table partitioned by family: the partition column comes last.
TABLE_COLUMNS = ["table_name", "row_key", "qualifier", "version", "value", "family"]


def create_cell_table(spark: SparkSession, name: str, location: str, families: Iterable[str]) -> None:
    """Create cell table ``name`` at ``location`` with the given families, unless it exists."""
    declared = sorted(set(families))
    if not declared or any(not f or "," in f or "'" in f for f in declared):
        raise ValueError(f"families must be non-empty names without commas or quotes: {declared}")
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {name} (
            table_name STRING, row_key STRING, qualifier STRING, version BIGINT, value BINARY, family STRING
        )
        USING parquet
        PARTITIONED BY (family)
        LOCATION '{location}'
        TBLPROPERTIES ('{FAMILIES_PROPERTY}' = '{",".join(declared)}')
        """
    )


def table_families(spark: SparkSession, name: str) -> list[str]:
    """The families a cell table was created with (catalog metadata, not data)."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return props[FAMILIES_PROPERTY].split(",")


def put_cells(spark: SparkSession, name: str, cells: DataFrame) -> None:
    """Append cells (one new version each) to table ``name``.

    Fails, writing nothing, when a cell names a family the table lacks.
    """
    families = table_families(spark, name)
    unknown = cells.where(~F.col("family").isin(families)).select("family").distinct().limit(5).collect()
    if unknown:
        raise ValueError(f"families not declared by {name}: {sorted(r.family for r in unknown)}")
    cells.select(*TABLE_COLUMNS).write.insertInto(name)
