"""Batch jobs, grouped by domain.

Each job is a function that takes DataFrames (or paths, for file-based jobs). A companion entry point
takes `(spark, data_dir)` and runs the job on the standard tables in that directory.
"""
