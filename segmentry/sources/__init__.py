"""Readers and writers for source tables, CSV, databases, job outputs and scratch storage."""
