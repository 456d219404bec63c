"""Column names and schemas shared by the feed, the message topic and the index."""

from pyspark.sql import types as T

# The ten fields of a staged article and of an article message, in file order.
ARTICLE_FIELDS = [
    "_c0",
    "country_name",
    "country_code",
    "latitude",
    "longitude",
    "source_url",
    "title",
    "description",
    "text",
    "publish_date",
]

# Every article message field is text on the topic.
MESSAGE_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in ARTICLE_FIELDS])

# A staged article row as built from the feed.
ARTICLE_SCHEMA = T.StructType(
    [
        T.StructField("_c0", T.LongType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("publish_date", T.StringType()),
    ]
)

# The 61 tab-separated fields of one export snapshot line, in file order, as the
# public GDELT 2.0 event codebook names them.
EVENT_LINE_FIELDS = [
    "GLOBALEVENTID", "SQLDATE", "MonthYear", "Year", "FractionDate",
    "Actor1Code", "Actor1Name", "Actor1CountryCode", "Actor1KnownGroupCode", "Actor1EthnicCode",
    "Actor1Religion1Code", "Actor1Religion2Code", "Actor1Type1Code", "Actor1Type2Code", "Actor1Type3Code",
    "Actor2Code", "Actor2Name", "Actor2CountryCode", "Actor2KnownGroupCode", "Actor2EthnicCode",
    "Actor2Religion1Code", "Actor2Religion2Code", "Actor2Type1Code", "Actor2Type2Code", "Actor2Type3Code",
    "IsRootEvent", "EventCode", "EventBaseCode", "EventRootCode", "QuadClass",
    "GoldsteinScale", "NumMentions", "NumSources", "NumArticles", "AvgTone",
    "Actor1Geo_Type", "Actor1Geo_FullName", "Actor1Geo_CountryCode", "Actor1Geo_ADM1Code", "Actor1Geo_ADM2Code",
    "Actor1Geo_Lat", "Actor1Geo_Long", "Actor1Geo_FeatureID",
    "Actor2Geo_Type", "Actor2Geo_FullName", "Actor2Geo_CountryCode", "Actor2Geo_ADM1Code", "Actor2Geo_ADM2Code",
    "Actor2Geo_Lat", "Actor2Geo_Long", "Actor2Geo_FeatureID",
    "ActionGeo_Type", "ActionGeo_FullName", "ActionGeo_CountryCode", "ActionGeo_ADM1Code", "ActionGeo_ADM2Code",
    "ActionGeo_Lat", "ActionGeo_Long", "ActionGeo_FeatureID",
    "DATEADDED", "SOURCEURL",
]
EVENT_FIELD_COUNT = len(EVENT_LINE_FIELDS)

# Every field is read as text; the service converts the few it uses.
EVENT_LINE_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in EVENT_LINE_FIELDS])

# Zero-based positions of the event fields the service uses.
EVENT_FIELD_POSITIONS = {
    "country_name": 52,
    "country_code": 53,
    "latitude": 56,
    "longitude": 57,
    "source_url": 60,
}

# The multi-topic labelled corpus, one JSON object per line.
NEWS_RECORD_FIELDS = ["link", "headline", "category", "short_description", "authors", "date"]
NEWS_RECORD_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in NEWS_RECORD_FIELDS])

# The single-topic war corpus, a CSV file with a header.
WAR_HEADLINE_SCHEMA = T.StructType(
    [
        T.StructField("headlines", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("press", T.StringType()),
        T.StructField("published", T.StringType()),
    ]
)

# How the search index maps the nine fields of a document.
INDEX_MAPPING = {
    "title": {"type": "text"},
    "description": {"type": "text"},
    "publish_date": {"type": "date", "format": "yyyyMMddHHmmss"},
    "predictedString": {"type": "text", "fielddata": True},
    "source_url": {"type": "text"},
    "country_name": {"type": "text"},
    "country_code": {"type": "keyword"},
    "location": {"type": "geo_point"},
    "host": {"type": "text", "fielddata": True},
}

# Column order of a classified document.
DOCUMENT_COLUMNS = [
    "title",
    "description",
    "publish_date",
    "predictedString",
    "source_url",
    "country_name",
    "country_code",
    "location",
    "host",
]
