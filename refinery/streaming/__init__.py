"""Incremental versions of the silver rule chains and the KPIs, on Structured Streaming."""
