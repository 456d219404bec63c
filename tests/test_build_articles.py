"""``build_articles`` against a plain-Python version of the same rules."""

import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from newsatlas.functions.html import parse_head
from newsatlas.functions.text import collapse_whitespace
from newsatlas.plans.articles import build_articles, snapshot_stage_counts
from newsatlas.tables import read_table

from helpers import data_dir

_STRIP = re.compile(r"[^a-zA-Z0-9 \t\n\x0b\x0c\r]+")


def _number(text):
    if text is None or "_" in text:
        return None
    try:
        return float(text)
    except ValueError:
        return None


def _clean(text):
    return _STRIP.sub("", " ".join(text.split()))


def brute_force_stages(folder):
    """Per-stage results of the article rules, computed row by row in Python."""
    con = duckdb.connect()
    lines = con.execute(f"SELECT snapshot, row_no, line FROM '{folder}/event_lines.parquet'").fetchall()
    pages = con.execute(f"SELECT url, fetched_at, html FROM '{folder}/fetched_pages.parquet'").fetchall()
    firsts, line_counts, complete_counts = {}, Counter(), Counter()
    for snapshot, row_no, line in lines:
        stamp = snapshot.split(".")[0]
        line_counts[stamp] += 1
        fields = line.split("\t")

        def get(i):
            return fields[i] if i < len(fields) and fields[i] != "" else None

        lat, lon = _number(get(56)), _number(get(57))
        row = (get(52), get(53), lat, lon, get(60))
        if any(v is None for v in row) or lat == lon:
            continue
        complete_counts[stamp] += 1
        key = (stamp, row[4])
        if key not in firsts or row_no < firsts[key][0]:
            firsts[key] = (row_no, row)
    latest = {}
    for url, fetched_at, html in pages:
        if html is None:
            continue
        title, description = parse_head(html)
        if title is None or description is None or title in ("ERROR", "403"):
            continue
        candidate = (fetched_at, title, description)
        if url not in latest or candidate > latest[url]:
            latest[url] = candidate
    attached = {}
    for (stamp, url), (row_no, row) in firsts.items():
        if url in latest:
            title, description = _clean(latest[url][1]), _clean(latest[url][2])
            attached[(stamp, row_no)] = (url, title, description, title + " " + description)
        else:
            attached[(stamp, row_no)] = (url, None, None, None)
    return firsts, attached, line_counts, complete_counts


def article_rows(firsts, attached, keep_failed=False, stamps=None):
    out = Counter()
    for (stamp, url), (row_no, row) in firsts.items():
        if stamps is not None and stamp not in stamps:
            continue
        _, title, description, text = attached[(stamp, row_no)]
        if text is None:
            if not keep_failed:
                continue
            title = description = text = " "
        out[(row_no, row[0], row[1], round(row[2], 6), round(row[3], 6), url, title, description, text, stamp)] += 1
    return out


def brute_force_articles(folder):
    firsts, attached, _, _ = brute_force_stages(folder)
    return article_rows(firsts, attached)


def _spark_articles(df):
    return Counter((r[0], r[1], r[2], round(r[3], 6), round(r[4], 6), *r[5:]) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_article_stages_match_brute_force(spark, folder):
    from newsatlas.plans import feed_jobs

    root = data_dir(folder)
    firsts, attached, line_counts, complete_counts = brute_force_stages(root)
    got = {(r.snapshot_id, r.row_no): (r.source_url, r.title, r.description, r.text)
           for r in feed_jobs.attach_page_metadata(spark, root).collect()}
    assert got == attached
    assert _spark_articles(feed_jobs.drop_unscraped(spark, root)) == article_rows(firsts, attached, keep_failed=True)
    stages = {r.publish_date: (r.lines, r.complete, r.first_per_url, r.articles)
              for r in feed_jobs.snapshot_stage_counts(spark, root).collect()}
    per_first = Counter(stamp for stamp, _ in firsts)
    per_article = Counter(stamp for (stamp, url), (row_no, _) in firsts.items() if attached[(stamp, row_no)][3] is not None)
    assert stages == {s: (line_counts[s], complete_counts[s], per_first[s], per_article[s]) for s in line_counts}
    listed = {r[0] for r in duckdb.connect().execute(
        f"SELECT DISTINCT split_part(split_part(t, '/', -1), '.', 1) FROM (SELECT unnest(regexp_split_to_array(line, '\\s+')) AS t "
        f"FROM '{root}/master_list.parquet') WHERE contains(t, 'export')").fetchall()}
    in_range = {s for s in listed if "20260610000000" <= s <= "20260611234500"}
    history = _spark_articles(feed_jobs.load_history_range(spark, root))
    assert history == article_rows(firsts, attached, stamps=in_range)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_build_articles_matches_brute_force(spark, folder):
    root = data_dir(folder)
    got = Counter(
        (r[0], r[1], r[2], round(r[3], 6), round(r[4], 6), *r[5:])
        for r in build_articles(read_table(spark, root, "event_lines"), read_table(spark, root, "fetched_pages")).collect()
    )
    want = brute_force_articles(root)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
    stages = snapshot_stage_counts(read_table(spark, root, "event_lines"), read_table(spark, root, "fetched_pages"))
    assert sum(r.articles for r in stages.collect()) == sum(want.values())


def test_collapse_whitespace_matches_python_split_for_every_code_point(spark):
    points = [c for c in range(1, 0x3100) if not 0xD800 <= c <= 0xDFFF]
    df = spark.createDataFrame([(c, f" a{chr(c)}{chr(c)}b ") for c in points], "c int, s string")
    got = {r.c: r.t for r in df.select("c", collapse_whitespace(F.col("s")).alias("t")).collect()}
    bad = [hex(c) for c in points if got[c] != " ".join(f" a{chr(c)}{chr(c)}b ".split())]
    assert bad == []


def test_country_page_coverage_matches_brute_force(spark):
    from newsatlas.plans import feed_jobs

    root = data_dir("sf0.01")
    firsts, attached, _, _ = brute_force_stages(root)
    events, with_page = Counter(), Counter()
    for (stamp, url), (row_no, row) in firsts.items():
        events[row[1]] += 1
        with_page[row[1]] += attached[(stamp, row_no)][3] is not None
    got = {r.country_code: (r.events, r.with_page) for r in feed_jobs.country_page_coverage(spark, root).collect()}
    assert got == {c: (events[c], with_page[c]) for c in events}


def test_host_fetch_latency_matches_brute_force(spark):
    import datetime as dt

    from newsatlas.plans import feed_jobs

    root = data_dir("sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    lines = con.execute(f"SELECT snapshot, line FROM '{root}/event_lines.parquet'").fetchall()
    pages = con.execute(f"SELECT url, fetched_at FROM '{root}/fetched_pages.parquet'").fetchall()
    first = {}
    for snapshot, line in lines:
        fields = line.split("\t")
        url = fields[60] if len(fields) > 60 and fields[60] != "" else None
        if url is not None:
            first[url] = min(first.get(url, snapshot[:14]), snapshot[:14])
    delays = {}
    for url, fetched_at in pages:
        if url not in first:
            continue
        host = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^@/?#]*@)?([^:/?#]*)", url)
        key = host.group(1).lower() if host and " " not in url and '"' not in url else None
        start = dt.datetime.strptime(first[url], "%Y%m%d%H%M%S").replace(tzinfo=dt.timezone.utc)
        delays.setdefault(key, []).append(int((fetched_at - start).total_seconds()))
    got = {r.host: (r.fetches, r.max_delay_seconds) for r in feed_jobs.host_fetch_latency(spark, root).collect()}
    assert got == {h: (len(d), max(d)) for h, d in delays.items()}
