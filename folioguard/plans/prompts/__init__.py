"""The prompt registry and its releases."""
