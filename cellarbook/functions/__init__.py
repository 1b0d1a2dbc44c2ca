"""Shared column expressions for money arithmetic, text handling and wine preference ranking."""
