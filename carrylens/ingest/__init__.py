"""Normalize raw venue data into canonical rows, and audit dropped records and defaulted values."""
