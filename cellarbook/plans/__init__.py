"""Batch jobs, grouped by domain. Each subpackage's ``queries`` module runs them on a directory."""
