"""Streaming versions of the degree and search jobs."""
