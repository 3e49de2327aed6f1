"""Data quality checks for collector outages, late polls and suspicious quotes."""
