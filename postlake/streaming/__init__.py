"""Structured Streaming versions of the ingestion jobs and their monitors.

Each class owns a folder containing its checkpoint and tables. ``start`` accepts any streaming DataFrame
with the expected schema, from files or a message bus, and resumes from the last checkpoint.
"""
