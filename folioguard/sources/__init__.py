"""Readers and writers: declared table schemas, landing folders and per-tenant tables."""
