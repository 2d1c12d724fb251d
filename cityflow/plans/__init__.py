"""Whole jobs: dashboard evaluation, backfill to stored tables, and the query catalogue."""
