"""Sinks for cell output: saved tables, warehouses and exports."""
