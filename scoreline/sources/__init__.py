"""Readers and writers: input tables, text lines, topics and reports."""
