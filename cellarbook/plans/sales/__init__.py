"""Sales analyses that use the report's definitions of purchase, amount and favourite wine."""
