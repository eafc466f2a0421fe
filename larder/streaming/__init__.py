"""Streaming jobs that update tables as files arrive, using the same cleaning rules as the daily batch jobs."""
