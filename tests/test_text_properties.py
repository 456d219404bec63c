"""Random-input properties of text cleaning and message encoding."""

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsatlas.functions.text import collapse_whitespace, compact_label, strip_special_chars
from newsatlas.operators.messages import encode_messages
from newsatlas.schemas import ARTICLE_FIELDS
from newsatlas.sources.messages import decode_messages

_TEXT = st.text(st.characters(blacklist_categories=("Cs",)), max_size=40)
_SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@_SETTINGS
@given(st.lists(_TEXT, min_size=1, max_size=30))
def test_cleaning_matches_python_definitions(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select(
        "i",
        collapse_whitespace(F.col("t")).alias("collapsed"),
        strip_special_chars(F.col("t")).alias("stripped"),
        compact_label(F.col("t")).alias("label"),
    ).collect()
    for r in rows:
        text = texts[r.i]
        assert r.collapsed == " ".join(text.split())
        assert r.stripped == re.sub(r"[^a-zA-Z0-9 \t\n\x0b\x0c\r]+", "", text)
        assert r.label == re.sub(r"[^a-zA-Z0-9]+", "", text)


_ROW = st.tuples(
    st.integers(0, 10**12),
    _TEXT,
    _TEXT,
    st.floats(-90, 90, allow_nan=False),
    st.floats(-180, 180, allow_nan=False),
    _TEXT,
    _TEXT,
    _TEXT,
    _TEXT,
    st.from_regex(r"\A[0-9]{14}\Z"),
)


@_SETTINGS
@given(st.lists(_ROW, min_size=1, max_size=20))
def test_encode_then_decode_gives_back_the_fields(spark, rows):
    df = spark.createDataFrame(
        rows,
        "_c0 long, country_name string, country_code string, latitude double, longitude double, "
        "source_url string, title string, description string, text string, publish_date string",
    )
    decoded = decode_messages(encode_messages(df).select("value")).collect()
    want = Counter(
        tuple(None if v == "" else v for v in (str(r[0]), r[1], r[2], r[3], r[4], *r[5:])) for r in rows
    )
    got = Counter(
        tuple(float(getattr(d, n)) if n in ("latitude", "longitude") else getattr(d, n) for n in ARTICLE_FIELDS)
        for d in decoded
    )
    assert got == want


_FIELD_VALUE = st.one_of(st.none(), _TEXT)


@_SETTINGS
@given(
    st.lists(
        st.one_of(
            st.dictionaries(st.sampled_from(ARTICLE_FIELDS), _FIELD_VALUE).map(lambda d: ("object", d)),
            _TEXT.map(lambda t: ("text", t)),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_decode_matches_python_json(spark, items):
    import json

    # Made-up message values for the test; the plain-text ones are deliberately not JSON.
    values = [json.dumps(v, ensure_ascii=bool(i % 2)) if kind == "object" else v for i, (kind, v) in enumerate(items)]
    df = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)],
                               "topic_partition int, msg_offset long, received_at timestamp, value string")
    got = {r.msg_offset: tuple(getattr(r, n) for n in ARTICLE_FIELDS) for r in decode_messages(df).collect()}
    for i, value in enumerate(values):
        try:
            parsed = json.loads(value)
        except ValueError:
            parsed = None
        if not isinstance(parsed, dict):
            assert got[i] == (None,) * len(ARTICLE_FIELDS), value
        else:
            assert got[i] == tuple(parsed.get(n) for n in ARTICLE_FIELDS), value


@_SETTINGS
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["s1", "s2"]),
            st.integers(0, 50),
            st.sampled_from(["u1", "u2", "U1", "u3"]),
            st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5])),
            st.one_of(st.none(), st.sampled_from([0.0, 1.0, 3.5])),
            st.one_of(st.none(), st.just("c")),
        ),
        min_size=1,
        max_size=40,
        unique_by=lambda r: (r[0], r[1]),
    )
)
def test_first_event_per_url_matches_python(spark, rows):
    from newsatlas.operators.events import complete_events, first_event_per_url

    df = spark.createDataFrame(
        [(s, n, "p", c, lat, lon, u) for s, n, u, lat, lon, c in rows],
        "snapshot_id string, row_no long, country_name string, country_code string, latitude double, longitude double, source_url string",
    )
    got = {(r.snapshot_id, r.source_url): r.row_no for r in first_event_per_url(complete_events(df)).collect()}
    want = {}
    for s, n, u, lat, lon, c in rows:
        if c is None or lat is None or lon is None or lat == lon:
            continue
        if (s, u) not in want or n < want[(s, u)]:
            want[(s, u)] = n
    assert got == want
