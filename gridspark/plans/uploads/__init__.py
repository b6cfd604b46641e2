"""Jobs that read uploaded expense files."""
