"""Readers for files, relational databases and the session catalog."""
