"""Access control: column masks, row filters, tags and grants."""
