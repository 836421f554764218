"""Structured Streaming jobs that keep reports, tables and alerts current as data arrives."""
