"""Read text files from a folder or object store, detecting the layout of each file.

Spark's CSV and JSON readers apply one layout and one header to all files matching a glob, pad
ragged records, skip names that start with an underscore, and cannot split files with multiline
fields. Here, tasks read file blocks directly and Spark aggregations infer their structure.
"""
