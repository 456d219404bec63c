"""Physical plans keep each expensive parse to one evaluation per row."""

import contextlib
import io

from newsatlas.operators.events import complete_events, first_event_per_url
from newsatlas.operators.messages import drop_incomplete_messages
from newsatlas.plans.articles import build_articles
from newsatlas.sources.feed import parse_events
from newsatlas.sources.messages import decode_messages
from newsatlas.tables import read_table

from helpers import data_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="simple")
    return out.getvalue()


def test_messages_are_parsed_once_even_when_filtered(spark):
    messages = read_table(spark, data_dir("sf0.001"), "article_messages")
    assert _plan(drop_incomplete_messages(decode_messages(messages))).count("from_json(") == 1


def test_event_lines_are_parsed_once_even_when_filtered(spark):
    lines = read_table(spark, data_dir("sf0.001"), "event_lines")
    plan = _plan(first_event_per_url(complete_events(parse_events(lines))))
    assert plan.count("from_csv(") == 1


def test_page_heads_are_parsed_once(spark):
    root = data_dir("sf0.001")
    plan = _plan(build_articles(read_table(spark, root, "event_lines"), read_table(spark, root, "fetched_pages")))
    assert plan.count("ArrowEvalPython") == 1
