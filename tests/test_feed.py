"""File list, polls, event parsing and per-snapshot deduplication."""

import datetime as dt
import io
import tracemalloc
import zipfile

import pandas as pd

from newsatlas.operators import events as ev
from newsatlas.sources import feed
from newsatlas.streaming.snapshots import NewSnapshotTracker


def _line(fields):
    cells = [""] * 61
    for pos, value in fields.items():
        cells[pos] = value
    return "\t".join(cells)


def test_manifest_keeps_export_tokens_anywhere_in_the_line(spark):
    lines = spark.createDataFrame(
        [
            (1, "1200 aaaa http://feed.example/20240101001500.export.CSV.zip"),
            (2, "3400 bbbb http://feed.example/20240101001500.mentions.CSV.zip"),
            (3, "http://feed.example/20240101003000.export.CSV.zip"),
            (4, "55\tcc  http://feed.example/20240101004500.export.CSV.zip"),
            (5, ""),
            (6, "1200 aaaa http://feed.example/20240101001500.export.CSV.zip"),
        ],
        "line_no long, line string",
    )
    rows = sorted(tuple(r) for r in feed.parse_manifest(lines).collect())
    assert rows == [
        (1, "http://feed.example/20240101001500.export.CSV.zip", "20240101001500"),
        (3, "http://feed.example/20240101003000.export.CSV.zip", "20240101003000"),
        (4, "http://feed.example/20240101004500.export.CSV.zip", "20240101004500"),
        (6, "http://feed.example/20240101001500.export.CSV.zip", "20240101001500"),
    ]
    latest = feed.latest_snapshot(lines).collect()
    assert [tuple(r) for r in latest] == [("http://feed.example/20240101004500.export.CSV.zip", "20240101004500")]
    day = feed.select_snapshots(lines, "20240101").collect()
    assert len(day) == 3


def test_polls_ignore_failures_and_stale_bodies(spark, scratch):
    # Made-up poll bodies for the test, including a deliberate error page.
    t0 = dt.datetime(2026, 6, 1, 0, 16)
    body = "1 a http://f/v2/20260601001500.export.CSV.zip\n2 b http://f/v2/20260601001500.mentions.CSV.zip\n3 c g"
    newer = body.replace("001500", "003000")
    polls = spark.createDataFrame(
        [
            (1, t0, body),
            (2, t0 + dt.timedelta(minutes=5), None),
            (3, t0 + dt.timedelta(minutes=10), "<html>502 Bad Gateway</html>"),
            (4, t0 + dt.timedelta(minutes=15), newer),
            (5, t0 + dt.timedelta(minutes=20), body),
        ],
        "poll_id long, polled_at timestamp, body string",
    )
    tracker = NewSnapshotTracker(spark, scratch + "/seen")
    first = sorted((r.snapshot_id, r.poll_id) for r in tracker.poll(polls).collect())
    assert first == [("20260601001500", 1), ("20260601003000", 4)]
    assert tracker.poll(polls).count() == 0


def test_parse_events_positions_nulls_and_namibia(spark):
    full = _line({52: "Windhoek, Namibia", 53: "NA", 56: "-22.5", 57: "17.08", 60: "https://a.example/x"})
    short = "\t".join(["1"] * 40)
    quoted = _line({52: '"Quoted" place', 53: "US", 56: "n/a", 57: "1", 60: "u"})
    lines = spark.createDataFrame(
        [("20260601001500.export.CSV", 0, full), ("20260601001500.export.CSV", 1, short), ("20260601001500.export.CSV", 2, quoted)],
        "snapshot string, row_no long, line string",
    )
    rows = {r.row_no: r for r in feed.parse_events(lines).collect()}
    assert rows[0].country_code == "NA" and rows[0].latitude == -22.5 and rows[0].snapshot_id == "20260601001500"
    assert rows[1].country_name is None and rows[1].source_url is None
    assert rows[2].country_name == '"Quoted" place' and rows[2].latitude is None


def test_coordinate_and_completeness_checks(spark):
    events = spark.createDataFrame(
        [
            ("s", 0, "p", "c", 0.0, 0.0, "u0"),
            ("s", 1, "p", "c", 12.5, 12.50, "u1"),
            ("s", 2, "p", "c", None, 3.0, "u2"),
            ("s", 3, "p", "c", 0.0, 5.0, "u3"),
            ("s", 4, "p", "c", 0.0, -0.0, "u4"),
        ],
        "snapshot_id string, row_no long, country_name string, country_code string, latitude double, longitude double, source_url string",
    )
    after_equal = ev.drop_equal_coordinates(events)
    assert sorted(r.row_no for r in after_equal.collect()) == [2, 3]
    assert [r.row_no for r in ev.complete_events(events).collect()] == [3]


def test_first_event_per_url_within_each_snapshot(spark):
    events = spark.createDataFrame(
        [
            ("s1", 0, None, "c", 1.0, 2.0, "u"),
            ("s1", 1, "p", "c", 1.0, 2.0, "u"),
            ("s1", 2, "p", "c", 1.0, 2.0, "u"),
            ("s1", 3, "p", "c", 1.0, 2.0, "U"),
            ("s2", 7, "p", "c", 1.0, 2.0, "u"),
        ],
        "snapshot_id string, row_no long, country_name string, country_code string, latitude double, longitude double, source_url string",
    )
    firsts = ev.first_event_per_url(ev.complete_events(events))
    assert sorted((r.snapshot_id, r.row_no) for r in firsts.collect()) == [("s1", 1), ("s1", 3), ("s2", 7)]
    assert firsts.columns == events.columns


def test_snapshot_archives_round_trip(spark, scratch):
    import io
    import zipfile

    lines = ["a\tb", "a\tb", "", "x\"y", "last"]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("20260601001500.export.CSV", "\n".join(lines))
        archive.writestr("ignored.txt", "not read")
    with open(f"{scratch}/20260601001500.export.CSV.zip", "wb") as out:
        out.write(buffer.getvalue())
    got = feed.read_snapshot_archives(spark, scratch).orderBy("row_no").collect()
    assert [(r.member, r.row_no, r.line) for r in got] == [
        ("20260601001500.export.CSV", i, line) for i, line in enumerate(lines)
    ]


def test_stamp_and_column_profile(spark):
    lines = spark.createDataFrame(
        [("20260601001500.export.CSV", 0, "x"), ("20260601001500.export.CSV", 1, "x")],
        "snapshot string, row_no long, line string",
    )
    stamp = ev.stamp_publish_date(lines).collect()[0]
    assert stamp.publish_date == "20260601001500" and stamp.lines == 2
    assert stamp.published_at == dt.datetime(2026, 6, 1, 0, 15)
    profile = {r.column: (r.data_type, r.non_null) for r in ev.column_profile(feed.parse_events(lines)).collect()}
    assert profile["latitude"] == ("double", 0) and profile["row_no"] == ("bigint", 2)


def test_snapshot_gaps_lists_missing_quarter_hours(spark):
    stamps = ["20260601234500", "20260602000000", "20260602004500", "20260602003000"]
    lines = spark.createDataFrame(
        [(i, f"1 c http://f/{s}.export.CSV.zip") for i, s in enumerate(stamps)], "line_no long, line string"
    )
    gaps = sorted(tuple(r) for r in feed.snapshot_gaps(lines).collect())
    assert gaps == [("20260602001500", dt.datetime(2026, 6, 2, 0, 15))]


def test_large_snapshot_files_are_read_in_blocks(spark, scratch):
    files = {"20260601000000.export.CSV": 4000, "20260601001500.export.CSV": 3, "20260601003000.export.CSV": 2500}
    for name, count in files.items():
        with open(f"{scratch}/{name}", "w", newline="") as out:
            out.writelines(f"{at}\ta\rb{'x' * (at % 50)}\r\n" for at in range(count))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = feed.read_snapshot_files(spark, scratch)
        assert lines.rdd.getNumPartitions() > len(files)
        got = sorted(map(tuple, lines.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(name, at, f"{at}\ta\rb{'x' * (at % 50)}") for name, count in files.items() for at in range(count)]


def test_unpacking_holds_only_part_of_a_snapshot(scratch):
    text = "\n".join(f"{at} {'x' * 90}" for at in range(300_000))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("20260601000000.export.CSV", text)
    batch = pd.DataFrame({"content": [buffer.getvalue()]})
    tracemalloc.start()
    try:
        count = sum(len(part) for part in feed._unzip_first_member([batch]))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert count == 300_000 and most < len(text) / 2
