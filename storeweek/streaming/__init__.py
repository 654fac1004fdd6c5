"""Incremental ingestion with Structured Streaming.

Landed files are read as a file stream with a declared text schema; progress
and operator state live in a checkpoint folder, so a stopped job resumes
where it left off and a rerun with no new files adds nothing. Jobs run with
``trigger(availableNow=True)``: process everything available, then stop.
"""
