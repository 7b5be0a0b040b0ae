"""Readers and writers: table schemas, CSV exports, report sinks."""
