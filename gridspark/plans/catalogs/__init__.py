"""Jobs over warehouse catalogs and object store listings."""
