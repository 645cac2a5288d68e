"""Readers and writers for edge tables, edge files and saved results."""
