"""Structured Streaming versions of the ingest jobs and live boards."""

from gainboard.streaming.boards import (start_ingest_volume, start_latest_readings, stream_ingest_volume,
                                        stream_latest_readings)

__all__ = ["start_ingest_volume", "start_latest_readings", "stream_ingest_volume", "stream_latest_readings",
           
           ]
