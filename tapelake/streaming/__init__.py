"""Structured Streaming queries for the live path.

Each query reads a stream with an explicit schema, keeps its progress in a
checkpoint and writes every micro-batch idempotently under its batch id, so a
restart neither loses nor doubles output.
"""
