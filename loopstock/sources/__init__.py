"""Readers and writers: input tables, feeds, API responses, pages and catalog tables."""
