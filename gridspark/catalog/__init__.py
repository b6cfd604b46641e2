"""Catalog of warehouse tables, stored objects and files, exposed as browsable trees."""
