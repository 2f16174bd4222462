"""Production monitoring and alerts."""
