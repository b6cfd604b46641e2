"""Run SQL cells over DataFrames and files, using Spark for parsing, planning and execution.

Existing cells use the DuckDB dialect, so their syntax is first translated (`spelling`) and the few
clauses that Spark does not support are rewritten individually (`queries`). The entry point is
`statements.run_sql`.
"""
