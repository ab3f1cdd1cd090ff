"""Readers and writers: raw extracts, stored layers, staging folders and sinks."""
