"""Readers and writers: declared-schema table reads, file formats, ingest."""
