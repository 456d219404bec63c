"""Title and description of an HTML page's head, parsed inside tasks.

Spark has no lenient HTML parser (``xpath`` rejects ordinary HTML), so a vectorised
pandas UDF runs the standard library's ``html.parser`` over Arrow batches. Parsing
stops at the end of the head, so page bodies (sometimes over 50 KB) are never walked.
"""

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsatlas.functions.shipping import ship_by_value

ship_by_value(__name__)

HEAD_FIELDS_TYPE = T.StructType(
    [T.StructField("title", T.StringType()), T.StructField("description", T.StringType())]
)


class _HeadDone(Exception):
    pass


class _HeadScanner(HTMLParser):
    """Collects the first head title and the first head meta description."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.in_head = False
        self.in_title = False
        self.title = None
        self.title_parts = []
        self.meta_seen = False
        self.description = None

    def handle_starttag(self, tag, attrs):
        if tag == "head":
            self.in_head = True
            return
        if tag == "body":
            raise _HeadDone
        if not self.in_head:
            return
        if tag == "title" and self.title is None and not self.in_title:
            self.in_title = True
            self.title_parts = []
        elif tag == "meta" and not self.meta_seen:
            found = {}
            for key, value in attrs:
                if key not in found:
                    found[key] = "" if value is None else value
            if found.get("name") == "description":
                self.meta_seen = True
                self.description = found.get("content")

    def handle_endtag(self, tag):
        if tag == "title" and self.in_title:
            self.title = "".join(self.title_parts)
            self.in_title = False
        elif tag == "head" and self.in_head:
            raise _HeadDone

    def handle_data(self, data):
        if self.in_title:
            self.title_parts.append(data)


def parse_head(html):
    """``(title, description)`` of one page; either is None when absent."""
    if html is None:
        return None, None
    scanner = _HeadScanner()
    try:
        scanner.feed(html)
        scanner.close()
    except _HeadDone:
        pass
    except Exception:
        pass
    if scanner.in_title and scanner.title is None:
        scanner.title = "".join(scanner.title_parts)
    return scanner.title, scanner.description


@F.pandas_udf(HEAD_FIELDS_TYPE)
def _head_fields(html: pd.Series) -> pd.DataFrame:
    parsed = [parse_head(h) for h in html]
    return pd.DataFrame(parsed, columns=["title", "description"], dtype=object)


# Marked non-deterministic only so that the optimizer never copies the call into both
# a filter and a projection: each body is parsed exactly once.
_head_fields_once = _head_fields.asNondeterministic()


def head_fields(html: Column) -> Column:
    """Struct ``(title, description)``: entity-decoded head title and meta description."""
    return _head_fields_once(html)
