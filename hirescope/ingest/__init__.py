"""Ingest landed API response pages into the journal, tracking request counters and watermarks."""
