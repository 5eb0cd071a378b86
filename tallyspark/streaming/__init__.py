"""Incremental versions of the batch reports over folders that keep filling."""
