"""Network flow analytics over a flow log filed in daily indices.

Ranges are open at both ends and compare the stored ``starttime`` column
with literals, so the predicate reaches the Parquet scan as a pushed filter.
Source addresses compare exactly, spaces kept; the null address is a group
of its own whose flow count is 0, because flows count non-null addresses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamsift.functions.times import MAX_EPOCH_MILLIS, MIN_EPOCH_MILLIS, format_epoch_seconds
from streamsift.operators.history import with_previous

INDEX_PREFIX = "flowlog-"
INDEX_DATE_FORMAT = "yyyy.MM.dd"


def in_open_range(lo: int, hi: int, col: str = "starttime") -> Column:
    """lo < col < hi; a null never qualifies."""
    return (F.col(col) > F.lit(lo)) & (F.col(col) < F.lit(hi))


def in_range(flows: DataFrame, lo: int, hi: int) -> DataFrame:
    return flows.where(in_open_range(lo, hi))


def per_source_totals(flows: DataFrame, keys: tuple[str, ...] = ("srcip",)) -> DataFrame:
    """flows = count of non-null srcip, byte sums of non-null values, per key."""
    return flows.groupBy(*keys).agg(
        F.count("srcip").alias("flows"),
        F.sum("downflow").alias("downflow"),
        F.sum("upflow").alias("upflow"),
    )


def report(flows: DataFrame, lo: int, hi: int, tz: str = "UTC") -> DataFrame:
    """Per-source totals over (lo, hi) with the first start time rendered."""
    return (
        in_range(flows, lo, hi)
        .groupBy("srcip")
        .agg(
            F.count("srcip").alias("flows"),
            F.sum("downflow").alias("downflow"),
            F.sum("upflow").alias("upflow"),
            F.min("starttime").alias("first_start"),
        )
        .select("srcip", "flows", "downflow", "upflow", format_epoch_seconds("first_start", tz).alias("first_seen"))
    )


TOTALS_SQL = """
SELECT srcip,
       COUNT(srcip) AS flows,
       SUM(downflow) AS downflow,
       SUM(upflow) AS upflow
FROM {view}
WHERE starttime > :lo AND starttime < :hi
GROUP BY srcip
"""


def totals_sql(flows: DataFrame, lo: int, hi: int, view: str = "traffic_flows") -> DataFrame:
    """Per-source totals as SQL over a named view, bounds passed as parameters."""
    spark = flows.sparkSession
    flows.createOrReplaceTempView(view)
    return spark.sql(TOTALS_SQL.format(view=view), args={"lo": lo, "hi": hi})


TOTALS_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {fn}(since BIGINT, until BIGINT)
RETURNS TABLE (srcip STRING, flows BIGINT, downflow BIGINT, upflow BIGINT)
RETURN SELECT srcip, COUNT(srcip), SUM(downflow), SUM(upflow)
       FROM {view}
       WHERE starttime > since AND starttime < until
       GROUP BY srcip
"""


def register_totals(flows: DataFrame, view: str = "traffic_flows", fn: str = "totals") -> None:
    """Register ``flows`` as ``view`` and the table function ``fn(since, until)``: per-source totals of that open range.

    Spark puts the function's query in place of the call, so a constant range reaches the scan.
    """
    flows.createOrReplaceTempView(view)
    flows.sparkSession.sql(TOTALS_FUNCTION_SQL.format(fn=fn, view=view))


def start_times(flows: DataFrame, lo: int, hi: int) -> DataFrame:
    """Per source, its distinct start times inside (lo, hi), sorted and comma-joined."""
    grouped = in_range(flows, lo, hi).groupBy("srcip").agg(
        F.sort_array(F.collect_set("starttime")).alias("start_times")
    )
    return grouped.select(
        "srcip", "start_times", F.array_join(F.col("start_times").cast("array<string>"), ",").alias("start_times_text")
    )


def with_metadata(flows: DataFrame) -> DataFrame:
    """Expose each document's origin as a map of '_index' and '_id'."""
    return flows.select(
        "srcip",
        "starttime",
        "downflow",
        "upflow",
        F.create_map(F.lit("_index"), F.col("index_name"), F.lit("_id"), F.col("doc_id")).alias("metadata"),
    )


def index_name(day: str) -> str:
    """'2026-03-09' -> 'flowlog-2026.03.09'."""
    return INDEX_PREFIX + day.replace("-", ".")


def index_date(col: str = "index_name") -> Column:
    return F.to_date(F.substring_index(F.col(col), "-", -1), INDEX_DATE_FORMAT)


def start_date(col: str = "starttime") -> Column:
    """UTC calendar date of epoch seconds."""
    return F.to_date(F.left(format_epoch_seconds(col), F.lit(10)))


def late_flows(flows: DataFrame) -> DataFrame:
    """Flows filed in an index whose date differs from their start date."""
    with_days = flows.where(F.col("starttime").isNotNull()).select(
        "doc_id", "index_name", "starttime", F.date_diff(index_date(), start_date()).alias("days_late")
    )
    return with_days.where(F.col("days_late") != 0)


def daily_totals(flows: DataFrame) -> DataFrame:
    """Per index and source: all rows count as flows, bytes summed."""
    return flows.groupBy("index_name", "srcip").agg(
        F.count("*").alias("flows"), F.sum("downflow").alias("downflow"), F.sum("upflow").alias("upflow")
    )


def top_talkers(flows: DataFrame, k: int = 10) -> DataFrame:
    """The k sources with the most bytes; ties to the smaller address."""
    per_source = (
        flows.where(F.col("srcip").isNotNull())
        .groupBy("srcip")
        .agg(
            F.sum(F.coalesce("downflow", F.lit(0)) + F.coalesce("upflow", F.lit(0))).alias("bytes"),
            F.count("*").alias("flows"),
        )
    )
    # Ordering then limiting plans as a per-task top-k merged once.
    top = per_source.orderBy(F.col("bytes").desc(), F.col("srcip").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("bytes").desc(), F.col("srcip").asc()))
    return top.select(rank.cast("int").alias("rank"), "srcip", "bytes", "flows")


def hourly_profile(flows: DataFrame) -> DataFrame:
    """Flows, bytes and distinct sources per UTC hour of day of the start."""
    hour = F.pmod(F.floor(F.col("starttime") / 3600), F.lit(24)).cast("int")
    return (
        flows.where(F.col("starttime").isNotNull())
        .groupBy(hour.alias("hour"))
        .agg(
            F.count("*").alias("flows"),
            F.sum("downflow").alias("downflow"),
            F.sum("upflow").alias("upflow"),
            F.count_distinct("srcip").alias("sources"),
        )
    )


def port_summary(flows: DataFrame) -> DataFrame:
    """Flows, bytes and distinct sources per destination port and protocol label.

    Every row counts (repeats included); the protocol label is kept as
    written, case included, so label variants stay visible.  bytes adds
    both directions, a null side counting 0.
    """
    both = F.coalesce(F.col("downflow"), F.lit(0)) + F.coalesce(F.col("upflow"), F.lit(0))
    return flows.groupBy("dstport", "proto").agg(
        F.count("*").alias("flows"),
        F.sum(both).alias("bytes"),
        F.count_distinct("srcip").alias("sources"),
    )


def reindexed_documents(flows: DataFrame) -> DataFrame:
    """Document ids filed in more than one daily index, with the first and last index.

    Exact repeats within one index count once.  The aggregation combines
    map-side, so an id's rows never gather in one task.
    """
    return (
        flows.groupBy("doc_id")
        .agg(
            F.count_distinct("index_name").alias("indices"),
            F.min("index_name").alias("first_index"),
            F.max("index_name").alias("last_index"),
        )
        .where(F.col("indices") > 1)
    )


def proto_variants(flows: DataFrame) -> DataFrame:
    """Each protocol label as written, its normalised form (trimmed, lower case) and flow count."""
    return flows.groupBy(F.lower(F.trim("proto")).alias("protocol"), "proto").agg(F.count("*").alias("flows"))


def documents(flows: DataFrame) -> DataFrame:
    """Each document once: of rows with one doc_id, the whole row from the index whose name sorts last."""
    columns = [c for c in flows.columns if c != "doc_id"]
    newest = flows.groupBy("doc_id").agg(F.max_by(F.struct(*columns), "index_name").alias("row"))
    return newest.select("doc_id", "row.*")


def filing_day() -> Column:
    """The UTC date a flow started; without a usable start the date in its index name, null if there is none."""
    start = F.col("starttime")
    usable = start.between(MIN_EPOCH_MILLIS // 1000, MAX_EPOCH_MILLIS // 1000)
    named = F.regexp_extract("index_name", r"[0-9]{4}\.[0-9]{2}\.[0-9]{2}\z", 0)
    return F.when(usable, F.date_from_unix_date(F.floor(start / 86400).cast("int"))).otherwise(
        F.translate(named, ".", "-").try_cast("date")
    )


def beacons(flows: DataFrame, least_starts: int = 10) -> DataFrame:
    """How regularly each source contacts each destination, for pairs with ``least_starts`` distinct start times.

    ``irregularity`` is the spread of the gaps between neighbouring starts
    relative to their mean: 0 for a contact made like clockwork, about 1 for
    one made at random.  Histories are compared day by day, so no task sorts
    all starts of a busy pair.
    """
    pair = ["srcip", "dstip"]
    starts = flows.select(*pair, "starttime").dropna().distinct()
    gaps = with_previous(starts, pair, ["starttime"], "starttime", F.floor(F.col("starttime") / 86400))
    gap = F.col("starttime") - F.col("previous")
    found = gaps.groupBy(*pair).agg(
        F.count("*").alias("starts"),
        F.min("starttime").alias("first_start"),
        F.max("starttime").alias("last_start"),
        F.avg(gap).alias("mean_gap"),
        F.stddev_pop(gap).alias("spread"),
    )
    return found.where(F.col("starts") >= least_starts).select(
        *pair, "starts", "first_start", "last_start", "mean_gap", (F.col("spread") / F.col("mean_gap")).alias("irregularity")
    )


def upload_spikes(flows: DataFrame, times: int = 10, least_hours: int = 24) -> DataFrame:
    """Hours in which a source uploads more than ``times`` its usual amount, the median over its active hours.

    Sources active in fewer than ``least_hours`` hours are not judged.  The
    median runs over one row per source and hour, never over flows.
    """
    start = F.col("starttime")
    hourly = (
        documents(flows.select("doc_id", "index_name", "srcip", "starttime", "upflow"))
        .where("srcip is not null and starttime is not null")
        .groupBy("srcip", (start - F.pmod(start, F.lit(3600))).alias("hour_start"))
        .agg(F.count("*").alias("flows"), F.sum(F.coalesce("upflow", F.lit(0))).alias("upload"))
    )
    source = Window.partitionBy("srcip")
    judged = hourly.select(
        "*", F.median("upload").over(source).alias("usual"), F.count("*").over(source).alias("hours")
    )
    return judged.where((F.col("hours") >= least_hours) & (F.col("upload") > times * F.col("usual"))).drop("hours")


def spike_destinations(flows: DataFrame) -> DataFrame:
    """Where the data of each upload spike went, and whether the source had contacted that address before.

    One row for each spike and each destination of its hour.  ``share`` is the
    destination's part of the spike's upload; ``is_new`` tells that the first
    contact in the whole log lies in that hour.  Flows are added up by hour
    before anything is joined.
    """
    start = F.col("starttime")
    hourly = (
        documents(flows.select("doc_id", "index_name", "srcip", "dstip", "starttime", "upflow"))
        .where("srcip is not null and starttime is not null")
        .groupBy("srcip", "dstip", (start - F.pmod(start, F.lit(3600))).alias("hour_start"))
        .agg(
            F.count("*").alias("flows"),
            F.sum(F.coalesce("upflow", F.lit(0))).alias("upload"),
            F.min("starttime").alias("first_contact"),
        )
    )
    history = hourly.withColumn("first_contact", F.min("first_contact").over(Window.partitionBy("srcip", "dstip")))
    spikes = upload_spikes(flows).select("srcip", "hour_start", F.col("upload").alias("whole"))
    return history.join(spikes, ["srcip", "hour_start"]).select(
        "srcip",
        "hour_start",
        "dstip",
        "flows",
        "upload",
        F.try_divide("upload", "whole").alias("share"),
        "first_contact",
        (F.col("first_contact") >= F.col("hour_start")).alias("is_new"),
    )


def distinct_sources_approx(flows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct source addresses per index."""
    return flows.groupBy("index_name").agg(
        F.approx_count_distinct("srcip", rsd).cast("double").alias("sources_estimate")
    )


def flow_quantiles_approx(flows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of download bytes per protocol label."""
    q = F.percentile_approx("downflow", [0.5, 0.9, 0.99], accuracy)
    return (
        flows.where(F.col("downflow").isNotNull())
        .groupBy("proto")
        .agg(q.alias("q"))
        .select("proto", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def register_format_time(spark, name: str = "format_time") -> None:
    """Register ``name(seconds)`` for SQL: epoch seconds as 'yyyy-MM-dd HH:mm:ss' UTC.

    A SQL function body stays a JVM expression, so calls keep whole-stage
    code generation.
    """
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(seconds BIGINT)
        RETURNS STRING
        RETURN left(cast(convert_timezone('UTC', 'UTC',
               timestampadd(SECOND, seconds, TIMESTAMP_NTZ'1970-01-01 00:00:00')) AS STRING), 19)"""
    )


FORMAT_TIME_SQL = """
SELECT doc_id, index_name, starttime, {fn}(starttime) AS start_text
FROM {view}
WHERE starttime > :lo AND starttime < :hi
"""


def formatted_starts_sql(flows: DataFrame, lo: int, hi: int, view: str = "traffic_flows", fn: str = "format_time") -> DataFrame:
    spark = flows.sparkSession
    register_format_time(spark, fn)
    flows.createOrReplaceTempView(view)
    return spark.sql(FORMAT_TIME_SQL.format(view=view, fn=fn), args={"lo": lo, "hi": hi})
