"""Jobs that write tables and exports and return the resulting contents."""
