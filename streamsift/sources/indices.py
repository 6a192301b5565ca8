"""Document indices: a flow log kept as daily indices in a search cluster or as Parquet.

``read_index`` is the thin connector layer for a live cluster: the format
and options are passed through, with filter pushdown on, and the scan is
usable from the DataFrame API or SQL once registered as a view.  Landed
Parquet flow logs are read with ``sources.tables.read_table`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Format name of the public Elasticsearch connector for Spark SQL.
SEARCH_FORMAT = "org.elasticsearch.spark.sql"


def read_index(
    spark: SparkSession,
    resource: str,
    nodes: str,
    options: dict[str, str] | None = None,
    metadata_field: str | None = None,
    fmt: str = SEARCH_FORMAT,
) -> DataFrame:
    """Scan one index (``resource`` is 'index' or 'index/type') with filters pushed down.

    ``metadata_field`` names a column that carries each document's index,
    type and id.  Needs the connector on the class path.
    """
    reader = (
        spark.read.format(fmt)
        .option("es.nodes", nodes)
        .option("pushdown", "true")
        .option("double.filtering", "false")
    )
    if metadata_field:
        reader = reader.option("es.read.metadata", "true").option("es.read.metadata.field", metadata_field)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(resource)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view for SQL, replacing a view of that name."""
    df.createOrReplaceTempView(name)
    return df
