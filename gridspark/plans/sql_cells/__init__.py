"""Jobs that run as SQL cells."""
