"""Shared DataFrame operators, designed to spread skewed keys across tasks."""
