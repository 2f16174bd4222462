"""Batch entry points. Each runs a complete job against a tenant schema and writes its output tables there."""
