"""Streaming pipelines for the billing report. Each reads a stream instead of a data directory."""
