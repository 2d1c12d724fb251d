"""Operators that prepare text corpora: filtering, deduplication, mixing and sharding of documents."""
