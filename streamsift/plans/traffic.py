"""Flow log jobs: ranges, per-source totals, daily and hourly views, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsift.operators import traffic as tr
from streamsift.session import run_dir, saved
from streamsift.sources.daily import DailyTable
from streamsift.sources.tables import read_table

# 2026-03-09 00:00 to 01:00 UTC, and the whole of that day, in epoch seconds.
HOUR_LO, HOUR_HI = 1773014400, 1773018000
DAY_LO, DAY_HI = 1773014400, 1773100800
SCAN_DAY = "2026-03-09"
SCAN_PORT = 443


def flows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "traffic_flows")


def traffic_report(spark: SparkSession, base: str) -> DataFrame:
    return tr.report(flows(spark, base), HOUR_LO, HOUR_HI)


def traffic_totals(spark: SparkSession, base: str) -> DataFrame:
    return tr.per_source_totals(tr.in_range(flows(spark, base), DAY_LO, DAY_HI))


def traffic_totals_sql(spark: SparkSession, base: str) -> DataFrame:
    return tr.totals_sql(flows(spark, base), HOUR_LO, HOUR_HI)


def filter_time_range(spark: SparkSession, base: str) -> DataFrame:
    return tr.in_range(flows(spark, base), HOUR_LO, HOUR_HI).select("srcip", "downflow", "upflow")


def traffic_start_times(spark: SparkSession, base: str) -> DataFrame:
    return tr.start_times(flows(spark, base), HOUR_LO, HOUR_HI)


def sql_function_format_time(spark: SparkSession, base: str) -> DataFrame:
    return tr.formatted_starts_sql(flows(spark, base), HOUR_LO, HOUR_HI)


def index_scan_day(spark: SparkSession, base: str, day: str = SCAN_DAY, port: int = SCAN_PORT) -> DataFrame:
    """One daily index, port filter pushed to the scan."""
    return flows(spark, base).where((F.col("index_name") == tr.index_name(day)) & (F.col("dstport") == port))


def index_scan_metadata(spark: SparkSession, base: str) -> DataFrame:
    return tr.with_metadata(flows(spark, base))


def traffic_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    return tr.daily_totals(flows(spark, base))


def traffic_top_talkers(spark: SparkSession, base: str) -> DataFrame:
    return tr.top_talkers(flows(spark, base), 10)


def traffic_port_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per destination port and protocol label: flows, bytes and distinct sources."""
    return tr.port_summary(flows(spark, base))


def traffic_reindexed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Flow documents filed in more than one daily index."""
    return tr.reindexed_documents(flows(spark, base))


def traffic_proto_variants(spark: SparkSession, base: str) -> DataFrame:
    """Protocol label spellings with their normalised form and flow counts."""
    return tr.proto_variants(flows(spark, base))


def traffic_hourly_profile(spark: SparkSession, base: str) -> DataFrame:
    return tr.hourly_profile(flows(spark, base))


def traffic_late_flows(spark: SparkSession, base: str) -> DataFrame:
    return tr.late_flows(flows(spark, base))


def traffic_distinct_sources_approx(spark: SparkSession, base: str) -> DataFrame:
    return tr.distinct_sources_approx(flows(spark, base))


def traffic_flow_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return tr.flow_quantiles_approx(flows(spark, base))


def traffic_beacons(spark: SparkSession, base: str) -> DataFrame:
    """Regularity of the contacts between each source and destination, to find machines that call home."""
    return tr.beacons(flows(spark, base))


def traffic_upload_spikes(spark: SparkSession, base: str) -> DataFrame:
    """Hours in which a source uploads far more than it usually does."""
    return tr.upload_spikes(flows(spark, base))


def flow_log_by_day(spark: SparkSession, base: str) -> DataFrame:
    """The flow log rebuilt as a table with one folder per start day, each document once."""
    table = DailyTable(f"{run_dir(spark, 'flow_log_by_day')}/flows")
    table.create(tr.documents(flows(spark, base)).withColumn("day", tr.filing_day()))
    return table.read(spark)


def traffic_spike_destinations(spark: SparkSession, base: str) -> DataFrame:
    """Where the data of each upload spike went."""
    return tr.spike_destinations(flows(spark, base))


def traffic_spike_days(spark: SparkSession, base: str) -> DataFrame:
    """Every flow of the days on which some source had an upload spike, for a closer look at those days alone."""
    table = DailyTable(f"{run_dir(spark, 'traffic_spike_days')}/flows")
    log = flows(spark, base)
    table.create(tr.documents(log).withColumn("day", tr.filing_day()))
    spiked = tr.upload_spikes(log).select(tr.start_date("hour_start").alias("day"))
    return table.load_days(spark, saved(spiked.distinct(), "spike_days"))


def traffic_totals_function(spark: SparkSession, base: str) -> DataFrame:
    """The per-source totals of an hour, called from SQL as a table function."""
    tr.register_totals(flows(spark, base))
    return spark.sql("SELECT * FROM totals(:lo, :hi)", args={"lo": HOUR_LO, "hi": HOUR_HI})


# Reference SQL (DuckDB, tables registered as views under their own names).
# Each states what the job of the same subject returns, for tests.

PER_SOURCE_REPORT_SQL = """
SELECT srcip,
       count(srcip) AS flows,
       CAST(sum(downflow) AS BIGINT) AS downflow,
       CAST(sum(upflow) AS BIGINT) AS upflow,
       strftime(epoch_ms(min(starttime) * 1000), '%Y-%m-%d %H:%M:%S') AS first_seen
FROM traffic_flows
WHERE starttime > 1773014400 AND starttime < 1773018000
GROUP BY srcip
"""

PER_SOURCE_DAY_TOTALS_SQL = """
SELECT srcip, count(srcip) AS flows,
       CAST(sum(downflow) AS BIGINT) AS downflow, CAST(sum(upflow) AS BIGINT) AS upflow
FROM traffic_flows
WHERE starttime > 1773014400 AND starttime < 1773100800
GROUP BY srcip
"""

PER_SOURCE_HOUR_TOTALS_SQL = """
SELECT srcip, count(srcip) AS flows,
       CAST(sum(downflow) AS BIGINT) AS downflow, CAST(sum(upflow) AS BIGINT) AS upflow
FROM traffic_flows
WHERE starttime > 1773014400 AND starttime < 1773018000
GROUP BY srcip
"""

PER_SOURCE_ALL_TOTALS_SQL = """
SELECT srcip, count(srcip) AS flows,
       CAST(sum(downflow) AS BIGINT) AS downflow, CAST(sum(upflow) AS BIGINT) AS upflow
FROM traffic_flows
GROUP BY srcip
"""

FLOWS_IN_HOUR_SQL = """
SELECT srcip, downflow, upflow
FROM traffic_flows
WHERE starttime > 1773014400 AND starttime < 1773018000
"""

START_TIMES_IN_HOUR_SQL = """
SELECT srcip,
       list(DISTINCT starttime ORDER BY starttime) AS start_times,
       array_to_string(list(DISTINCT starttime ORDER BY starttime), ',') AS start_times_text
FROM traffic_flows
WHERE starttime > 1773014400 AND starttime < 1773018000
GROUP BY srcip
"""

FORMATTED_STARTS_IN_HOUR_SQL = """
SELECT doc_id, index_name, starttime,
       strftime(epoch_ms(starttime * 1000), '%Y-%m-%d %H:%M:%S') AS start_text
FROM traffic_flows
WHERE starttime > 1773014400 AND starttime < 1773018000
"""

DAY_INDEX_PORT_SCAN_SQL = """
SELECT * FROM traffic_flows
WHERE index_name = 'flowlog-2026.03.09' AND dstport = 443
"""

INDEX_SOURCE_TOTALS_SQL = """
SELECT index_name, srcip, count(*) AS flows,
       CAST(sum(downflow) AS BIGINT) AS downflow, CAST(sum(upflow) AS BIGINT) AS upflow
FROM traffic_flows
GROUP BY index_name, srcip
"""

TOP_TEN_SOURCES_BY_BYTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY bytes DESC, srcip) AS INTEGER) AS rank, srcip, bytes, flows
FROM (
    SELECT srcip, CAST(sum(coalesce(downflow, 0) + coalesce(upflow, 0)) AS BIGINT) AS bytes, count(*) AS flows
    FROM traffic_flows
    WHERE srcip IS NOT NULL
    GROUP BY srcip
)
QUALIFY rank <= 10
"""

PORT_PROTOCOL_SUMMARY_SQL = """
SELECT dstport, proto, count(*) AS flows,
       CAST(sum(coalesce(downflow, 0) + coalesce(upflow, 0)) AS BIGINT) AS bytes,
       count(DISTINCT srcip) AS sources
FROM traffic_flows
GROUP BY dstport, proto
"""

REINDEXED_DOCUMENTS_SQL = """
SELECT doc_id, count(DISTINCT index_name) AS indices, min(index_name) AS first_index, max(index_name) AS last_index
FROM traffic_flows
GROUP BY doc_id
HAVING count(DISTINCT index_name) > 1
"""

PROTO_VARIANTS_SQL = """
SELECT lower(trim(proto)) AS protocol, proto, count(*) AS flows
FROM traffic_flows
GROUP BY ALL
"""

HOUR_OF_DAY_PROFILE_SQL = """
SELECT CAST(hour(epoch_ms(starttime * 1000)) AS INTEGER) AS hour,
       count(*) AS flows,
       CAST(sum(downflow) AS BIGINT) AS downflow, CAST(sum(upflow) AS BIGINT) AS upflow,
       count(DISTINCT srcip) AS sources
FROM traffic_flows
WHERE starttime IS NOT NULL
GROUP BY 1
"""

LATE_FILED_FLOWS_SQL = """
SELECT doc_id, index_name, starttime,
       CAST(strptime(right(index_name, 10), '%Y.%m.%d')::DATE - CAST(epoch_ms(starttime * 1000) AS DATE) AS INTEGER)
           AS days_late
FROM traffic_flows
WHERE starttime IS NOT NULL
  AND strptime(right(index_name, 10), '%Y.%m.%d')::DATE <> CAST(epoch_ms(starttime * 1000) AS DATE)
"""

CONTACT_REGULARITY_SQL = """
WITH starts AS (
    SELECT DISTINCT srcip, dstip, starttime FROM traffic_flows
    WHERE srcip IS NOT NULL AND dstip IS NOT NULL AND starttime IS NOT NULL
),
gaps AS (
    SELECT *, starttime - lag(starttime) OVER (PARTITION BY srcip, dstip ORDER BY starttime) AS gap FROM starts
)
SELECT srcip, dstip, count(*) AS starts, min(starttime) AS first_start, max(starttime) AS last_start,
       avg(gap) AS mean_gap, stddev_pop(gap) / avg(gap) AS irregularity
FROM gaps
GROUP BY srcip, dstip
HAVING count(*) >= 10
"""

_FLOW_DOCUMENTS_SQL = """
WITH documents AS (
    SELECT * FROM traffic_flows
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY index_name DESC) = 1
)
"""

UPLOAD_SPIKES_SQL = _FLOW_DOCUMENTS_SQL + """
, hourly AS (
    SELECT srcip, CAST(floor(starttime / 3600) * 3600 AS BIGINT) AS hour_start,
           count(*) AS flows, CAST(sum(coalesce(upflow, 0)) AS BIGINT) AS upload
    FROM documents
    WHERE srcip IS NOT NULL AND starttime IS NOT NULL
    GROUP BY ALL
),
usual AS (SELECT srcip, median(upload) AS usual FROM hourly GROUP BY srcip HAVING count(*) >= 24)
SELECT srcip, hour_start, flows, upload, usual
FROM hourly JOIN usual USING (srcip)
WHERE upload > 10 * usual
"""

SPIKE_DESTINATIONS_SQL = UPLOAD_SPIKES_SQL.replace("SELECT srcip, hour_start, flows, upload, usual", """,
spikes AS (SELECT srcip, hour_start, upload AS whole""") + """),
firsts AS (
    SELECT srcip, dstip, min(starttime) AS first_contact
    FROM documents WHERE starttime IS NOT NULL GROUP BY ALL
)
SELECT d.srcip, hour_start, d.dstip, count(*) AS flows, CAST(sum(coalesce(upflow, 0)) AS BIGINT) AS upload,
       sum(coalesce(upflow, 0)) / nullif(any_value(whole), 0) AS share,
       any_value(first_contact) AS first_contact,
       any_value(first_contact) BETWEEN hour_start AND hour_start + 3599 AS is_new
FROM documents d
JOIN spikes s ON d.srcip = s.srcip AND CAST(floor(d.starttime / 3600) * 3600 AS BIGINT) = s.hour_start
JOIN firsts f ON f.srcip = d.srcip AND f.dstip = d.dstip
GROUP BY d.srcip, hour_start, d.dstip
"""

FLOWS_BY_START_DAY_SQL = _FLOW_DOCUMENTS_SQL + """
SELECT CASE WHEN starttime BETWEEN -62135596800 AND 253402300799
            THEN DATE '1970-01-01' + CAST(floor(starttime / 86400) AS INTEGER)
            ELSE CAST(try_strptime(regexp_extract(index_name, '[0-9]{4}\\.[0-9]{2}\\.[0-9]{2}$'), '%Y.%m.%d') AS DATE)
       END AS day,
       doc_id, index_name, srcip, dstip, dstport, proto, starttime, endtime, downflow, upflow
FROM documents
"""

SPIKE_DAY_FLOWS_SQL = FLOWS_BY_START_DAY_SQL.replace("SELECT CASE", """,
hourly AS (
    SELECT srcip, floor(starttime / 3600) AS hour, sum(coalesce(upflow, 0)) AS upload
    FROM documents WHERE srcip IS NOT NULL AND starttime IS NOT NULL GROUP BY ALL
),
usual AS (SELECT srcip, median(upload) AS usual FROM hourly GROUP BY srcip HAVING count(*) >= 24)
SELECT CASE""") + """
WHERE day IN (
    SELECT DATE '1970-01-01' + CAST(floor(hour / 24) AS INTEGER)
    FROM hourly JOIN usual USING (srcip) WHERE upload > 10 * usual
)
"""
