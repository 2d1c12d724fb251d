"""Readers: raw message tables, landed snapshots, stored feed tables, inferred schemas."""
