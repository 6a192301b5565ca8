"""Landed Parquet tables, one folder or file per table under a base path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = (
    "topic string, partition int, offset bigint, msg_key binary, payload binary, msg_ts timestamp"
)
OFFSET_SCHEMA = (
    "group_id string, topic string, partition int, saved_offset string, committed_at timestamp"
)
CELL_SCHEMA = (
    "table_name string, row_key string, family string, qualifier string, version bigint, value binary"
)
FLOW_SCHEMA = (
    "doc_id string, index_name string, srcip string, dstip string, dstport int, proto string, "
    "starttime bigint, endtime bigint, downflow bigint, upflow bigint"
)
ARTICLE_STORE_SCHEMA = (
    "doc_id string, url string, title string, content string, timestamp string, "
    "source_name string, types string, indexed_at timestamp"
)
LANG_SAMPLE_SCHEMA = "sample_id bigint, lang string, text string"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table by name from a base folder."""
    return spark.read.parquet(table_path(base, name))
