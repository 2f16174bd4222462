"""Scoring and comparing prompt versions on the test corpus."""
