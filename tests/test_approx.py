"""Approximate traffic and word queries checked against exact answers within their stated error."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from streamsift.plans import traffic
from streamsift.sources.tables import read_table


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_distinct_sources_within_five_percent(spark, request, tables):
    base = request.getfixturevalue(tables)
    exact = {
        r.index_name: r.n
        for r in read_table(spark, base, "traffic_flows").groupBy("index_name").agg(F.count_distinct("srcip").alias("n")).collect()
    }
    got = {r.index_name: r.sources_estimate for r in traffic.traffic_distinct_sources_approx(spark, base).collect()}
    assert set(got) == set(exact)
    for name, n in exact.items():
        assert abs(got[name] - n) <= 0.05 * n


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, request, tables):
    base = request.getfixturevalue(tables)
    flows = read_table(spark, base, "traffic_flows").where(F.col("downflow").isNotNull())
    ranked = flows.select(
        "proto", "downflow", F.rank().over(Window.partitionBy("proto").orderBy("downflow")).alias("lo"),
        F.count("*").over(Window.partitionBy("proto").orderBy("downflow")).alias("hi"),
        F.count("*").over(Window.partitionBy("proto")).alias("n"),
    ).distinct()
    spans = {}
    for r in ranked.collect():
        spans.setdefault(r.proto, {"n": r.n, "values": {}})["values"][r.downflow] = (r.lo, r.hi)
    for r in traffic.traffic_flow_quantiles_approx(spark, base).collect():
        group = spans[r.proto]
        for q, value in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo, hi = group["values"][value]
            target = math.ceil(q * group["n"])
            slack = 0.01 * group["n"]
            assert lo - slack <= target <= hi + slack
