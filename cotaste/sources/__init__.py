"""Readers and writers for text directories, typed tables, versioned tables and scratch storage."""
