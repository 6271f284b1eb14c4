"""Readers for tables, raw files and request bodies, and job output directories."""
