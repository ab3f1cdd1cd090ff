"""Structured Streaming versions of the intake jobs (files arriving in a landing folder)."""
