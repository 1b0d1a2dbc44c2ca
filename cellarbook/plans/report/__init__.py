"""The customer report: metrics, refresh call handling and updates to the stored table."""
