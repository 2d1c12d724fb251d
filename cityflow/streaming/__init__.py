"""Structured Streaming jobs: continuous feed normalisation, latest state, snapshot split, refresh."""
