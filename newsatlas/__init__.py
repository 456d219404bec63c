"""newsatlas: geolocated news analytics on Spark.

The package ingests a geolocated event feed published every 15 minutes, joins the
events to the web pages they cite, trains a TF-IDF + Naive Bayes topic classifier on
labelled corpora, scores article messages in batch or with Structured Streaming, and
answers questions by country, topic, publisher and time.

Every public function is a ``DataFrame -> DataFrame`` transformation built from Spark
SQL expressions, MLlib stages or Structured Streaming. Python only runs inside tasks
for three things Spark has no built-in for: unpacking ZIP archives, fetching web pages
and parsing HTML heads.
"""

__version__ = "0.1.0"
