"""Data sources for cells: DataFrames, files, object stores and warehouses."""
