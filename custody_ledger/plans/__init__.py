"""Request planning for the fetcher: re-check sweeps, new id discovery and backfills."""
