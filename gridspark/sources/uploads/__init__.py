"""Read uploaded files in bulk from a DataFrame containing their bytes.

Spark's file readers require one schema for all files and fail the job on a corrupt file. Here,
each file is parsed with its own header, and corrupt files are reported without affecting the rest.
"""
