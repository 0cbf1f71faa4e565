"""playstats: listening-history analytics on Apache Spark.

Ingests plays from a scrobbling API (raw page responses or landed track records, loaded
incrementally above a stored mark) and from streaming-service export files, unifies them into one
time-zone-aware ``plays`` table, and computes summaries, KPIs, rankings, heatmaps, trends and
the artist race as lazy DataFrame operators; streaming versions keep the tables current.
"""

__version__ = "0.1.0"
