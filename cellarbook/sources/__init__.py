"""Data sources and sinks: shop input tables, streams, job output and scratch storage."""
