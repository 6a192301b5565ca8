"""Article jobs: validation, rejects, filters, language, upserts and ingest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from streamsift.functions.text import utf16_units
from streamsift.functions.times import epoch_millis, epoch_seconds, format_epoch_millis, parse_datetime
from streamsift.operators import articles as art
from streamsift.operators import language as lang_ops
from streamsift.operators import offsets as off
from streamsift.operators.history import with_previous
from streamsift.session import run_dir
from streamsift.sources import messages as msg
from streamsift.sources import stores
from streamsift.sources.tables import read_table

TARGET_LANGUAGE = "zh"
MIN_CONTENT_UNITS = 20
INDEXER_GROUP = "article-indexer"


def article_messages(spark: SparkSession, base: str) -> DataFrame:
    """Distinct messages of the article topic."""
    return msg.distinct_messages(msg.for_topics(read_table(spark, base, "topic_messages"), art.ARTICLE_TOPIC))


def rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rejected article messages; copies are removed after parsing, so accepted payloads are never shuffled."""
    messages = msg.for_topics(read_table(spark, base, "topic_messages"), art.ARTICLE_TOPIC)
    return art.rejected(art.classify(messages)).dropDuplicates(["partition", "offset"])


def accepted_articles(spark: SparkSession, base: str) -> DataFrame:
    return art.accepted(art.classify(article_messages(spark, base)))


def profiles(spark: SparkSession, base: str) -> DataFrame:
    return lang_ops.trained_profiles(read_table(spark, base, "lang_samples"))


def articles_parse(spark: SparkSession, base: str) -> DataFrame:
    return accepted_articles(spark, base).select(
        "partition", "offset", "id", "url", "title", "content", "timestamp_ms", "source_name", "types"
    )


def articles_rejected(spark: SparkSession, base: str) -> DataFrame:
    """Rejected article messages, written to a rejects table and read back."""
    out = run_dir(spark, "articles_rejected")
    rejects(spark, base).write.parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/rejects")


def rejects_summary(spark: SparkSession, base: str) -> DataFrame:
    return rejects(spark, base).drop("payload").groupBy("partition", "reason").agg(F.count("*").alias("messages"))


def format_epoch_millis_job(spark: SparkSession, base: str, tz: str = "Asia/Shanghai") -> DataFrame:
    return accepted_articles(spark, base).select(
        "partition", "offset", "timestamp_ms", format_epoch_millis("timestamp_ms", tz).alias("formatted")
    )


def parse_datetime_epoch(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    """Stored publication times read in zone ``tz`` as epoch seconds and milliseconds."""
    store = read_table(spark, base, "article_index")
    instant = parse_datetime("timestamp", tz)
    return store.select(
        "doc_id", "timestamp", epoch_seconds(instant).alias("epoch_seconds"), epoch_millis(instant).alias("epoch_millis")
    )


def filter_content_length(spark: SparkSession, base: str, min_len: int = MIN_CONTENT_UNITS) -> DataFrame:
    measured = accepted_articles(spark, base).select(
        "partition", "offset", "id", utf16_units("content").alias("content_units")
    )
    return measured.where(F.col("content_units") > min_len)


def language_detect(spark: SparkSession, base: str) -> DataFrame:
    acc = accepted_articles(spark, base)
    return lang_ops.detect(acc, ["partition", "offset"], "content", profiles(spark, base))


def filter_language(spark: SparkSession, base: str, target: str = TARGET_LANGUAGE) -> DataFrame:
    prof = lang_ops.trained_profiles(read_table(spark, base, "lang_samples"), folds=None)
    lang_ops.require_language(prof, target)
    acc = accepted_articles(spark, base).select("partition", "offset", "id", "content")
    detected = lang_ops.with_language(acc, ["partition", "offset"], "content", prof)
    return detected.where(F.col("lang") == target).select("partition", "offset", "id")


def language_mix_by_source(spark: SparkSession, base: str) -> DataFrame:
    acc = accepted_articles(spark, base).select("partition", "offset", "source_name", "content")
    detected = lang_ops.with_language(acc, ["partition", "offset"], "content", profiles(spark, base))
    return detected.groupBy("source_name", "lang").agg(F.count("*").alias("articles"))


def article_revisions(spark: SparkSession, base: str) -> DataFrame:
    acc = accepted_articles(spark, base)
    latest = F.max_by(F.struct("partition", "offset", "timestamp_ms"), F.struct("offset", "partition"))
    return acc.groupBy("id").agg(
        F.count("*").alias("revisions"), latest.alias("l"), F.min("timestamp_ms").alias("first_timestamp_ms")
    ).select(
        "id",
        "revisions",
        F.col("l.partition").alias("latest_partition"),
        F.col("l.offset").alias("latest_offset"),
        F.col("l.timestamp_ms").alias("latest_timestamp_ms"),
        "first_timestamp_ms",
    )


def articles_by_source_day(spark: SparkSession, base: str, min_len: int = MIN_CONTENT_UNITS) -> DataFrame:
    acc = accepted_articles(spark, base).where(art.content_longer_than(min_len))
    day = F.to_date(F.left(format_epoch_millis("timestamp_ms", "UTC"), F.lit(10)))
    return acc.groupBy("source_name", day.alias("day")).agg(
        F.count("*").alias("messages"), F.count_distinct("id").alias("ids")
    )


def docs_with_order(articles: DataFrame, tz: str = "UTC", *more: Column) -> DataFrame:
    return articles.select(
        F.col("id").alias("doc_id"),
        "url",
        "title",
        "content",
        format_epoch_millis("timestamp_ms", tz).alias("timestamp"),
        "source_name",
        "types",
        "offset",
        "partition",
        *more,
    )


def documents_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Every accepted revision upserted by id into the article store."""
    out = run_dir(spark, "documents_upsert")
    stored = read_table(spark, base, "article_index").select(*stores.DOC_COLUMNS)
    updates = docs_with_order(accepted_articles(spark, base))
    result = stores.upsert(stored, updates, "doc_id", ["offset", "partition"], stores.DOC_COLUMNS)
    result.write.parquet(f"{out}/store")
    return spark.read.parquet(f"{out}/store")


# Messages are compared with earlier ones in stretches of this many offsets.
OFFSETS_AT_ONCE = 100_000


def changes(stored: DataFrame, articles: DataFrame, tz: str = "UTC") -> DataFrame:
    """One row for each field that an accepted article changed in the store, with its old and new value.

    Articles replace their document one by one in the order of (offset,
    partition), nulls included; a document not stored before counts as null in
    every field.  Applying the rows in that order to ``stored`` gives the store
    after all the articles.
    """
    row = F.struct(*art.STORE_FIELDS).alias("doc")
    before = stored.select("doc_id", row, F.lit(-1).cast("bigint").alias("offset"), F.lit(-1).alias("partition"))
    versions = before.unionByName(docs_with_order(articles, tz).select("doc_id", row, "offset", "partition"))
    stretch = F.floor(F.col("offset") / OFFSETS_AT_ONCE)
    compared = with_previous(versions, ["doc_id"], ["offset", "partition"], "doc", stretch).where("offset >= 0")
    fields = [
        F.struct(F.lit(f).alias("field"), F.col("previous")[f].alias("old_value"), F.col("doc")[f].alias("new_value"))
        for f in art.STORE_FIELDS
    ]
    return compared.select("partition", "offset", "doc_id", F.inline(F.array(*fields))).where("not old_value <=> new_value")


def article_changes(spark: SparkSession, base: str) -> DataFrame:
    """A change feed, so that other systems can follow the article store without copying it."""
    return changes(read_table(spark, base, "article_index"), accepted_articles(spark, base))


def documents_append(spark: SparkSession, base: str) -> DataFrame:
    """Every accepted message row appended, landed copies included, to a new table."""
    out = run_dir(spark, "documents_append")
    rows = msg.for_topics(read_table(spark, base, "topic_messages"), art.ARTICLE_TOPIC)
    docs = art.as_documents(art.accepted(art.classify(rows)))
    stores.append(docs, f"{out}/documents")
    return spark.read.parquet(f"{out}/documents")


def write_history(stored: DataFrame, articles: DataFrame, out: str, tz: str = "UTC") -> DataFrame:
    """Every version of each document with the period in which it was current.

    ``stored`` documents count from ``indexed_at`` and accepted ``articles``
    from their message's time, so a late message takes its place in the past.
    Of versions from one moment a message beats the stored document, and
    among messages the highest (offset, partition) wins.
    """
    spark = stored.sparkSession
    opening = stored.select(*stores.DOC_COLUMNS, F.col("indexed_at").alias("valid_from"), F.lit(None).cast("bigint").alias("offset"), F.lit(None).cast("int").alias("partition"))
    revisions = docs_with_order(articles, tz, F.col("msg_ts").alias("valid_from")).select(*opening.columns)
    values = [c for c in stores.DOC_COLUMNS if c != "doc_id"]
    newest = F.max_by(F.struct(*values), F.struct("offset", "partition")).alias("doc")
    versions = opening.unionByName(revisions).groupBy("doc_id", "valid_from").agg(newest)
    versions.select("doc_id", "valid_from", "doc.*").write.parquet(f"{out}/versions")
    versions = spark.read.parquet(f"{out}/versions")
    # Counted backwards, the version before a row is the one that replaced it.
    back = versions.select("doc_id", "valid_from", (-F.unix_micros("valid_from")).alias("back"))
    periods = with_previous(back, ["doc_id"], ["back"], "valid_from", F.shiftright("back", 36))
    ends = periods.select("doc_id", "valid_from", F.col("previous").alias("valid_to"))
    history = versions.join(ends, ["doc_id", "valid_from"]).select("doc_id", "valid_from", "valid_to", *values)
    history.write.parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


def article_store_history(spark: SparkSession, base: str) -> DataFrame:
    """The article store with all its versions, readable as of any moment."""
    messages = msg.for_topics(read_table(spark, base, "topic_messages"), art.ARTICLE_TOPIC)
    articles = art.accepted(art.classify(messages))
    return write_history(read_table(spark, base, "article_index"), articles, run_dir(spark, "article_store_history"))


def ingest_articles(
    spark: SparkSession,
    messages: DataFrame,
    store: DataFrame,
    samples: DataFrame,
    out: str,
    target: str = TARGET_LANGUAGE,
    min_len: int = MIN_CONTENT_UNITS,
    group_id: str = INDEXER_GROUP,
    tz: str = "UTC",
) -> DataFrame:
    """The article ingest job over a batch of messages.

    Steps, in order: count the input; parse and classify once into a staged
    table; write the rejects; keep accepted articles over ``min_len`` UTF-16
    units whose language is ``target``; upsert them into ``store`` (newest
    (offset, partition) per id replaces the document whole); and only then
    record the group's next offset per partition.  Returns the new store.
    """
    prof = lang_ops.trained_profiles(samples, folds=None)
    lang_ops.require_language(prof, target)

    seen = Observation("article_ingest_input")
    counted = msg.distinct_messages(messages).observe(seen, F.count("*").alias("messages"))
    classified = art.classify(counted)
    staged = classified.select(
        "topic",
        "partition",
        "offset",
        F.when(F.col("reason").isNotNull(), F.col("payload_text")).alias("payload_text"),
        *art.ARTICLE_FIELDS,
        "timestamp_ms",
        "reason",
        F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status"),
    )
    staged.write.partitionBy("status").parquet(f"{out}/staged")
    spark.createDataFrame([(seen.get["messages"],)], "messages bigint").write.parquet(f"{out}/input_counts")

    staged_all = spark.read.parquet(f"{out}/staged")
    rejects = staged_all.where(F.col("status") == "rejected").select(
        "partition", "offset", "reason", F.col("payload_text").alias("payload")
    )
    rejects.write.parquet(f"{out}/rejects")

    long_enough = staged_all.where((F.col("status") == "accepted") & art.content_longer_than(min_len))
    detected = lang_ops.with_language(long_enough, ["partition", "offset"], "content", prof)
    kept = detected.where(F.col("lang") == target).drop("lang")
    updated = stores.upsert(
        store.select(*stores.DOC_COLUMNS), docs_with_order(kept, tz), "doc_id", ["offset", "partition"], stores.DOC_COLUMNS
    )
    updated.write.parquet(f"{out}/store")

    # The commit follows the store write, so a crash before it replays the
    # batch, and the keyed store absorbs the repeat.
    off.next_offsets(staged_all, group_id).write.mode("append").parquet(f"{out}/commits")
    return spark.read.parquet(f"{out}/store")


def article_ingest(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "article_ingest")
    messages = msg.for_topics(read_table(spark, base, "topic_messages"), art.ARTICLE_TOPIC)
    return ingest_articles(
        spark, messages, read_table(spark, base, "article_index"), read_table(spark, base, "lang_samples"), out
    )


# Reference SQL (DuckDB, tables registered as views under their own names).

STORED_TIMES_AS_EPOCH_SQL = """
WITH parsed AS (
    SELECT doc_id, "timestamp",
           CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ts
    FROM article_index
)
SELECT doc_id, "timestamp", epoch_ms(ts) // 1000 AS epoch_seconds, epoch_ms(ts) AS epoch_millis
FROM parsed
"""

# Article validation rules in DuckDB SQL.  DuckDB cannot decode invalid UTF-8
# with replacement characters, so payloads it cannot decode come out null
# here (and so malformed) where the Spark job keeps them as U+FFFD text.

_ARTICLE_FIELD_SQL = """
CASE WHEN NOT is_object THEN NULL
     WHEN json_type(t, '$."{f}"') IS NULL OR json_type(t, '$."{f}"') = 'NULL' THEN NULL
     WHEN json_type(t, '$."{f}"') = 'VARCHAR' THEN json_extract_string(t, '$."{f}"')
     ELSE json_extract(t, '$."{f}"')::VARCHAR END AS "{f}"
"""

_CLASSIFIED_ARTICLES_SQL = f"""
WITH messages AS (
    SELECT DISTINCT partition, "offset", try(decode(payload)) AS t
    FROM topic_messages WHERE topic = 'article-records'
),
shaped AS (
    SELECT partition, "offset", t,
           CASE WHEN t IS NOT NULL AND json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_object
    FROM messages
),
fields AS (
    SELECT partition, "offset", t, is_object,
           {", ".join(_ARTICLE_FIELD_SQL.format(f=f).strip() for f in art.ARTICLE_FIELDS)}
    FROM shaped
),
classified AS (
    SELECT *,
           CASE WHEN NOT is_object THEN 'malformed_json'
                WHEN NOT regexp_full_match(coalesce("timestamp", ''), '[+-]?[0-9]+') THEN 'bad_timestamp'
                WHEN TRY_CAST("timestamp" AS HUGEINT) NOT BETWEEN -62135596800000 AND 253402300799999
                    THEN 'bad_timestamp'
                WHEN content IS NULL THEN 'missing_content'
                WHEN id IS NULL THEN 'missing_id' END AS reason
    FROM fields
)
"""

ACCEPTED_ARTICLES_SQL = _CLASSIFIED_ARTICLES_SQL + """
SELECT partition, "offset", id, url, title, content, CAST("timestamp" AS BIGINT) AS timestamp_ms, source_name, types
FROM classified WHERE reason IS NULL
"""

REJECTED_ARTICLES_SQL = _CLASSIFIED_ARTICLES_SQL + """
SELECT partition, "offset", reason, t AS payload FROM classified WHERE reason IS NOT NULL
"""

UNDECODABLE_ARTICLES_SQL = """
SELECT DISTINCT partition, "offset" FROM topic_messages
WHERE topic = 'article-records' AND payload IS NOT NULL AND try(decode(payload)) IS NULL
"""

UPSERTED_STORE_SQL = _CLASSIFIED_ARTICLES_SQL + """
, newest AS (
    SELECT id,
           arg_max(struct_pack(url, title, content, ms := CAST("timestamp" AS BIGINT), source_name, types),
                   ("offset", partition)) AS d
    FROM classified WHERE reason IS NULL GROUP BY id
)
SELECT doc_id, url, title, content, "timestamp", source_name, types
FROM article_index WHERE doc_id NOT IN (SELECT id FROM newest)
UNION ALL
SELECT id, d.url, d.title, d.content, strftime(make_timestamp(d.ms * 1000), '%Y-%m-%d %H:%M:%S'),
       d.source_name, d.types
FROM newest
"""

# The ingest with the language model replaced by a script rule (Han
# characters and no kana or hangul), an independent stand-in for the true
# Chinese set, and the UTF-16 length counting supplementary characters twice.
CHINESE_BY_SCRIPT_STORE_SQL = _CLASSIFIED_ARTICLES_SQL + """
, kept AS (
    SELECT * FROM classified
    WHERE reason IS NULL
      AND length(content) + length(regexp_replace(content, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) > 20
      AND regexp_matches(content, '\\p{Han}')
      AND NOT regexp_matches(content, '[\\p{Hiragana}\\p{Katakana}\\p{Hangul}]')
),
newest AS (
    SELECT id,
           arg_max(struct_pack(url, title, content, ms := CAST("timestamp" AS BIGINT), source_name, types),
                   ("offset", partition)) AS d
    FROM kept GROUP BY id
)
SELECT doc_id, url, title, content, "timestamp", source_name, types
FROM article_index WHERE doc_id NOT IN (SELECT id FROM newest)
UNION ALL
SELECT id, d.url, d.title, d.content, strftime(make_timestamp(d.ms * 1000), '%Y-%m-%d %H:%M:%S'),
       d.source_name, d.types
FROM newest
"""

LENGTH_PASSING_ARTICLES_SQL = _CLASSIFIED_ARTICLES_SQL + """
SELECT count(*) FROM classified
WHERE reason IS NULL
  AND length(content) + length(regexp_replace(content, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) > 20
"""

REJECT_COUNTS_SQL = _CLASSIFIED_ARTICLES_SQL + """
SELECT partition, reason, count(*) AS messages FROM classified WHERE reason IS NOT NULL GROUP BY ALL
"""

REVISIONS_PER_ID_SQL = _CLASSIFIED_ARTICLES_SQL + """
SELECT id, count(*) AS revisions,
       arg_max(partition, ("offset", partition)) AS latest_partition,
       max("offset") AS latest_offset,
       arg_max(CAST("timestamp" AS BIGINT), ("offset", partition)) AS latest_timestamp_ms,
       min(CAST("timestamp" AS BIGINT)) AS first_timestamp_ms
FROM classified WHERE reason IS NULL GROUP BY id
"""

SOURCE_DAY_VOLUME_SQL = _CLASSIFIED_ARTICLES_SQL + """
SELECT source_name, CAST(make_timestamp(CAST("timestamp" AS BIGINT) * 1000) AS DATE) AS day,
       count(*) AS messages, count(DISTINCT id) AS ids
FROM classified
WHERE reason IS NULL
  AND length(content) + length(regexp_replace(content, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) > 20
GROUP BY ALL
"""

LONG_CONTENT_SQL = _CLASSIFIED_ARTICLES_SQL + """
SELECT partition, "offset", id,
       length(content) + length(regexp_replace(content, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS content_units
FROM classified
WHERE reason IS NULL
  AND length(content) + length(regexp_replace(content, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) > 20
"""

DOCUMENT_PERIODS_SQL = _CLASSIFIED_ARTICLES_SQL + """
, versions AS (
    SELECT doc_id, indexed_at AS valid_from, url, title, content, "timestamp", source_name, types, -1 AS o, -1 AS p
    FROM article_index
    UNION ALL
    SELECT c.id, m.msg_ts, c.url, c.title, c.content,
           strftime(make_timestamp(CAST(c."timestamp" AS BIGINT) * 1000), '%Y-%m-%d %H:%M:%S'), c.source_name, c.types,
           c."offset", c.partition
    FROM classified c
    JOIN (SELECT DISTINCT partition, "offset", msg_ts FROM topic_messages WHERE topic = 'article-records') m
      USING (partition, "offset")
    WHERE c.reason IS NULL
),
single AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY doc_id, valid_from ORDER BY o DESC, p DESC) = 1)
SELECT doc_id, valid_from, lead(valid_from) OVER (PARTITION BY doc_id ORDER BY valid_from) AS valid_to,
       url, title, content, "timestamp", source_name, types
FROM single
"""
