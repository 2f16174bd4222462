"""Access auditing and table lineage."""
