"""Readers and writers: trade files, table folders, stream sources and sinks."""
