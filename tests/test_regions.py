"""Links between countries and shares by region, against plain Python."""

from itertools import combinations

import pytest

from newsatlas.operators.analytics import category_share_by_region
from newsatlas.operators.events import country_links


def test_country_links(spark):
    events = [("http://a.example/1", "US"), ("http://a.example/1", "FR"), ("http://a.example/1", "FR"), ("http://a.example/2", "US"),
              ("http://a.example/3", "FR"), ("http://a.example/3", "NA"), ("http://a.example/3", "US"), ("Wire Bulletin", "US"), ("Wire Bulletin", "DE")]
    df = spark.createDataFrame(events, "source_url string, country_code string")
    articles = {}
    for url, country in events:
        if url.startswith("http"):
            articles.setdefault(country, set()).add(url)
    want = {
        (a, b): (len(articles[a] & articles[b]), pytest.approx(len(articles[a] & articles[b]) / len(articles[a] | articles[b])))
        for a, b in combinations(sorted(articles), 2)
        if articles[a] & articles[b]
    }
    assert {(r.country_a, r.country_b): (r.articles, r.share) for r in country_links(df).collect()} == want


def test_country_links_never_join_articles(spark):
    """The planner takes parsed events for tiny and would send all articles to every executor."""
    df = spark.createDataFrame([("http://a.example/1", "US"), ("http://a.example/1", "FR")], "source_url string, country_code string")
    plan = country_links(df)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and not any("source_url" in line for line in joins)


def test_shares_by_region(spark):
    docs = spark.createDataFrame([("US", "CRIME"), ("US", "WAR"), ("CA", "WAR"), ("XX", "WAR"), (None, "WAR"), ("PO", "ARTS")], "country_code string, predictedString string")
    regions = spark.createDataFrame([("US", "North"), ("CA", "North"), ("PO", None)], "country_code string, region string")
    found = {(r.region, r.category): (r.articles, round(r.share, 3)) for r in category_share_by_region(docs, regions).collect()}
    assert found == {("North", "CRIME"): (1, 0.333), ("North", "WAR"): (2, 0.667), (None, "WAR"): (2, 0.667), (None, "ARTS"): (1, 0.333)}
