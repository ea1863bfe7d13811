"""Structured Streaming versions of the staging import and of request quoting and intake."""
