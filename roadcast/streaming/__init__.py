"""Structured Streaming jobs: typed ingest of the incident export, request
validation, live per-corridor components and request forecasting. Every sink is
restart-safe: a file sink with its commit log, or ``foreachBatch`` writing a new
attempt folder per batch, of which readers keep one, so a replayed batch never
duplicates rows and nothing is overwritten."""
