"""Structured Streaming versions of the hourly reports, kept current as log files arrive."""
