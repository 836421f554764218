"""Readers and writers for input tables, text files, result files and job-managed tables."""
