"""eventide: a Spark-native engine for daily news-event feeds.

It loads raw daily event files into bronze, silver and gold tables, ranks
stories by importance, decodes actor and event codes, profiles and
de-duplicates the events, extracts and summarises article text, models
topics and assembles a categorised digest of top stories.  Everything is
expressed as DataFrame / Spark SQL / Spark ML / Structured Streaming plans.
"""

__version__ = "0.1.0"
