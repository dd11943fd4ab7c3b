"""Incremental order intake: upserts and streaming queries."""
