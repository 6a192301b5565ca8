"""Wide-column jobs: cell scans, version resolution, puts, counters and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsift.functions.times import format_epoch_millis
from streamsift.operators import articles as art
from streamsift.operators import cells as cellops
from streamsift.operators import counters as ctr
from streamsift.operators import lookup
from streamsift.operators import profiles as prof
from streamsift.session import run_dir
from streamsift.sources import messages as msg
from streamsift.sources.tables import read_table

ARTICLE_TABLE = "articles"
ARTICLE_FAMILY = "d"


def cell_store(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cell_store")


def topic(spark: SparkSession, base: str, name: str) -> DataFrame:
    return msg.distinct_messages(msg.for_topics(read_table(spark, base, "topic_messages"), name))


def store_cells(store: DataFrame) -> DataFrame:
    """Article store rows as cells versioned by their write time."""
    with_version = store.withColumn("_version", F.unix_millis("indexed_at"))
    return cellops.from_rows(with_version, "doc_id", art.STORE_FIELDS, ARTICLE_TABLE, ARTICLE_FAMILY, "_version")


def rows_to_cells(spark: SparkSession, base: str) -> DataFrame:
    cells = store_cells(read_table(spark, base, "article_index"))
    return cells.select("row_key", "family", "qualifier", "version", "value")


def cells_flatten(spark: SparkSession, base: str) -> DataFrame:
    return cellops.flatten(cell_store(spark, base))


def cells_scan_rows(spark: SparkSession, base: str) -> DataFrame:
    return cellops.scan_rows(cell_store(spark, base))


def cells_latest(spark: SparkSession, base: str) -> DataFrame:
    return cellops.latest(cell_store(spark, base))


def cells_to_rows(spark: SparkSession, base: str) -> DataFrame:
    return cellops.to_rows(cell_store(spark, base), prof.PEOPLE_TABLE, prof.PEOPLE_FAMILY, prof.PROFILE_FIELDS)


def cells_typed_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    return cellops.typed_roundtrip(cell_store(spark, base), ctr.COUNTER_TABLE)


def article_put_cells(articles: DataFrame, tz: str = "UTC") -> DataFrame:
    """Accepted articles as puts: one cell per non-null field, version = message time."""
    rows = articles.select(
        "id",
        "url",
        "title",
        "content",
        format_epoch_millis("timestamp_ms", tz).alias("timestamp"),
        "source_name",
        "types",
        F.unix_millis("msg_ts").alias("_version"),
        "offset",
        "partition",
    )
    return cellops.from_rows(
        rows, "id", art.STORE_FIELDS, ARTICLE_TABLE, ARTICLE_FAMILY, "_version", extra=["offset", "partition"]
    )


def cells_put(spark: SparkSession, base: str) -> DataFrame:
    """Put a batch of article cells over the opening cells and read the table back; highest version wins.

    Each cell is stored with its message's position, so that any later reader resolves equal versions alike.
    """
    table = f"{run_dir(spark, 'cells_put')}/{ARTICLE_TABLE}"
    order = ["from_batch", "offset", "partition"]
    opening = store_cells(read_table(spark, base, "article_index"))
    puts = article_put_cells(art.accepted(art.classify(topic(spark, base, art.ARTICLE_TOPIC))))
    unplaced = {"offset": F.lit(None).cast("bigint"), "partition": F.lit(None).cast("int")}
    cellops.write(opening.withColumns({"from_batch": F.lit(False), **unplaced}), table, extra=order)
    cellops.write(puts.withColumn("from_batch", F.lit(True)), table, extra=order)
    newest = F.max_by(F.struct("version", "value", "from_batch"), F.struct("version", *order))
    best = spark.read.parquet(table).groupBy("row_key", "qualifier").agg(newest.alias("c"))
    return best.select(
        "row_key", "qualifier", F.col("c.version").alias("version"),
        F.col("c.value").cast("string").alias("value"), F.col("c.from_batch").alias("from_batch"),
    )


def profile_updates_apply(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "profile_updates_apply")
    cells = cell_store(spark, base)
    puts = prof.puts(topic(spark, base, prof.PROFILE_TOPIC))
    version = cellops.version_after(cellops.newest_version(cells.where(F.col("table_name") == prof.PEOPLE_TABLE)))
    cellops.write(prof.as_cells(puts, version), f"{out}/people")
    return prof.apply(cells, spark.read.parquet(f"{out}/people").select(
        "row_key", "qualifier", F.col("value").cast("string").alias("value")
    ))


def counters_apply(spark: SparkSession, base: str) -> DataFrame:
    """All order deltas added to stored counters, unknown products inserted at zero."""
    out = run_dir(spark, "counters_apply")
    cells = cell_store(spark, base)
    sums = ctr.delta_sums(ctr.deltas(topic(spark, base, ctr.ORDER_TOPIC)))
    totals = ctr.apply(ctr.opening(cells), sums, insert_missing=True)
    totals.write.parquet(f"{out}/totals")
    written = spark.read.parquet(f"{out}/totals")
    version = cellops.version_after(cellops.newest_version(cells.where(F.col("table_name") == ctr.COUNTER_TABLE)))
    cellops.write(ctr.as_cells(written, version), f"{out}/counter_cells")
    return written


def write_ledger(cells: DataFrame, messages: DataFrame, out: str) -> DataFrame:
    """Apply distinct order messages one by one to the counters in ``cells``; the ledger of all deltas.

    The last counters of each product touched are written as new cells to
    ``out``/counter_cells.  A run whose ``cells`` include them goes on from there.
    """
    spark = cells.sparkSession
    ctr.ledger(ctr.opening(cells), ctr.deltas(messages)).write.parquet(f"{out}/ledger")
    ledger = spark.read.parquet(f"{out}/ledger")
    last = F.max_by(F.struct(F.col("account_after").alias("account_num"), F.col("amount_after").alias("amount_num")), F.struct("offset", "partition"))
    version = cellops.version_after(cellops.newest_version(cells.where(F.col("table_name") == ctr.COUNTER_TABLE)))
    totals = ledger.groupBy("product_id").agg(last.alias("c")).select("product_id", "c.*")
    cellops.write(ctr.as_cells(totals, version), f"{out}/counter_cells")
    return ledger


def order_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Every order delta with its product's counters before and after it."""
    return write_ledger(cell_store(spark, base), topic(spark, base, ctr.ORDER_TOPIC), run_dir(spark, "order_ledger"))


def cells_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every product counter, with the change from the one before."""
    return ctr.version_changes(read_table(spark, base, "counter_history"))


def lookup_hits(spark: SparkSession, base: str) -> DataFrame:
    return lookup.hits(topic(spark, base, ctr.ORDER_TOPIC), cell_store(spark, base), ctr.COUNTER_TABLE)


def lookup_misses(spark: SparkSession, base: str) -> DataFrame:
    return lookup.misses(topic(spark, base, ctr.ORDER_TOPIC), cell_store(spark, base), ctr.COUNTER_TABLE)


# Reference SQL (DuckDB, tables registered as views under their own names).

NEWEST_CELL_VERSIONS_SQL = """
SELECT table_name, row_key, family, qualifier,
       max(version) AS version, arg_max(value, version) AS value, count(DISTINCT version) AS versions
FROM cell_store
GROUP BY table_name, row_key, family, qualifier
"""

COUNTER_CELLS_AS_INT32_SQL = """
WITH current AS (
    SELECT row_key, qualifier, arg_max(value, version) AS value
    FROM cell_store WHERE table_name = 'product_counters'
    GROUP BY row_key, qualifier
),
decoded AS (
    SELECT row_key, qualifier,
           CASE WHEN octet_length(value) >= 4 THEN substr(hex(value), 1, 8) END AS hex8
    FROM current
),
numbers AS (
    SELECT row_key, qualifier, hex8,
           CAST(CASE WHEN hex8 IS NULL THEN NULL
                     WHEN CAST('0x' || hex8 AS BIGINT) >= 2147483648 THEN CAST('0x' || hex8 AS BIGINT) - 4294967296
                     ELSE CAST('0x' || hex8 AS BIGINT) END AS INTEGER) AS number
    FROM decoded
)
SELECT k.row_key AS product_id,
       max(number) FILTER (WHERE qualifier = 'accountNum') AS account_num,
       max(number) FILTER (WHERE qualifier = 'amountNum') AS amount_num,
       max(hex8) FILTER (WHERE qualifier = 'accountNum') AS account_hex,
       max(hex8) FILTER (WHERE qualifier = 'amountNum') AS amount_hex
FROM (SELECT DISTINCT row_key FROM cell_store WHERE table_name = 'product_counters') k
LEFT JOIN numbers n ON n.row_key = k.row_key
GROUP BY k.row_key
"""

STORE_ROWS_AS_CELLS_SQL = """
SELECT doc_id AS row_key, 'd' AS family, qualifier, epoch_ms(indexed_at) AS version, encode(text) AS value
FROM (
    UNPIVOT (SELECT doc_id, indexed_at, url, title, content, "timestamp", source_name, types FROM article_index)
    ON url, title, content, "timestamp", source_name, types
    INTO NAME qualifier VALUE text
)
"""

ORDER_KEYS_FOUND_SQL = """
WITH orders AS (
    SELECT DISTINCT partition, "offset", decode(msg_key) AS product_id
    FROM topic_messages WHERE topic = 'order-deltas'
)
SELECT partition, "offset", product_id FROM orders
WHERE product_id IN (SELECT row_key FROM cell_store WHERE table_name = 'product_counters')
"""

ORDER_KEYS_MISSING_SQL = """
WITH orders AS (
    SELECT DISTINCT partition, "offset", decode(msg_key) AS product_id
    FROM topic_messages WHERE topic = 'order-deltas'
)
SELECT partition, "offset", product_id FROM orders
WHERE product_id IS NULL
   OR product_id NOT IN (SELECT row_key FROM cell_store WHERE table_name = 'product_counters')
"""
