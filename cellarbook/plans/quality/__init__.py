"""Data quality: table loading, profiling, and checks for rows that the report drops."""
