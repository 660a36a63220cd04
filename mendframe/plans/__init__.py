"""The film-data refresh and its jobs."""
