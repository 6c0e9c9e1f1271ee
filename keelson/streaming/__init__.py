"""Structured Streaming forms of the jobs and their result store."""
