"""Article validation against the same rules written in DuckDB SQL.

Positions whose payload DuckDB cannot decode are compared only on the
Spark side: they must be decoded with U+FFFD and still be classified.
"""

from __future__ import annotations

import pytest

from streamsift.plans import articles
from tests.compare import assert_same, duckdb_rows, rows_of


def _without(rows, positions):
    return type(rows)({k: v for k, v in rows.items() if (k[0], k[1]) not in positions})


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(articles.articles_parse, articles.ACCEPTED_ARTICLES_SQL), (articles.articles_rejected, articles.REJECTED_ARTICLES_SQL)],
    ids=["accepted", "rejected"],
)
def test_article_rules_match_sql(spark, request, tables, job, sql):
    base = request.getfixturevalue(tables)
    undecodable = set(duckdb_rows(base, articles.UNDECODABLE_ARTICLES_SQL))
    got = rows_of(job(spark, base))
    assert_same(_without(got, undecodable), _without(duckdb_rows(base, sql), undecodable))


def test_undecodable_payloads_are_kept_with_replacement_characters(spark, odd):
    undecodable = set(duckdb_rows(odd, articles.UNDECODABLE_ARTICLES_SQL))
    accepted = {(r.partition, r.offset) for r in articles.articles_parse(spark, odd).collect()}
    rejected = {(r.partition, r.offset): r.payload for r in articles.articles_rejected(spark, odd).collect()}
    assert undecodable
    for position in undecodable:
        assert (position in accepted) != (position in rejected)
        if position in rejected:
            assert "\ufffd" in rejected[position]


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_upserted_store_matches_sql(spark, request, tables):
    base = request.getfixturevalue(tables)
    undecodable = set(duckdb_rows(base, articles.UNDECODABLE_ARTICLES_SQL))
    touched = {
        r.id for r in articles.articles_parse(spark, base).collect() if (r.partition, r.offset) in undecodable
    }
    got = rows_of(articles.documents_upsert(spark, base))
    want = duckdb_rows(base, articles.UPSERTED_STORE_SQL)

    def keep(rows):
        return type(rows)({k: v for k, v in rows.items() if k[0] not in touched})

    assert_same(keep(got), keep(want))


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_ingest_keeps_chinese_within_one_percent(spark, request, tables):
    base = request.getfixturevalue(tables)
    got = rows_of(articles.article_ingest(spark, base))
    want = duckdb_rows(base, articles.CHINESE_BY_SCRIPT_STORE_SQL)
    passing = next(iter(duckdb_rows(base, articles.LENGTH_PASSING_ARTICLES_SQL)))[0]
    differing = {k[0] for k in (got - want) + (want - got)}
    assert len({k[0] for k in got}) == sum(got.values())
    assert len(differing) <= 0.01 * passing


@pytest.mark.parametrize(
    "job,sql",
    [
        (articles.rejects_summary, articles.REJECT_COUNTS_SQL),
        (articles.article_revisions, articles.REVISIONS_PER_ID_SQL),
        (articles.articles_by_source_day, articles.SOURCE_DAY_VOLUME_SQL),
        (articles.filter_content_length, articles.LONG_CONTENT_SQL),
    ],
    ids=["rejects_summary", "article_revisions", "articles_by_source_day", "filter_content_length"],
)
def test_article_summaries_match_sql(spark, small, job, sql):
    assert not duckdb_rows(small, articles.UNDECODABLE_ARTICLES_SQL)
    assert_same(rows_of(job(spark, small)), duckdb_rows(small, sql))


def test_long_content_matches_sql_on_odd_rows(spark, odd):
    undecodable = set(duckdb_rows(odd, articles.UNDECODABLE_ARTICLES_SQL))
    got = rows_of(articles.filter_content_length(spark, odd))
    assert_same(_without(got, undecodable), _without(duckdb_rows(odd, articles.LONG_CONTENT_SQL), undecodable))
