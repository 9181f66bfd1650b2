"""Readers and writers: loan tables, intake lines, saved artifacts."""
