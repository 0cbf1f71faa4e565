"""Structured Streaming jobs: ingestion into the stored tables, and live counts over plays."""

from playstats.streaming.ingest import (
    landed_record_lines,
    stream_export,
    stream_plays,
    stream_scrobbles,
    table_stream,
)
from playstats.streaming.live import stream_artist_counts, stream_daily_counts, stream_kpis

__all__ = [
    "landed_record_lines",
    "stream_artist_counts",
    "stream_daily_counts",
    "stream_export",
    "stream_kpis",
    "stream_plays",
    "stream_scrobbles",
    "table_stream",
]
