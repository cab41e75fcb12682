"""Declared source schemas, raw readers and file sinks."""
