"""Operators for preparing text corpora: filtering, deduplication, scoring, mixing and sharding."""
