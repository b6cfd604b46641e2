"""Structured Streaming support for notebook cells.

Each sink returns a `DataStreamWriter`. Start it with any trigger, or pass it to
`runner.run_available_now` to process all available data and stop.
"""
