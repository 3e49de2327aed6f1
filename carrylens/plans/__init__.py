"""End-to-end jobs that take a ``Config`` and chain operators and tables. All are safe to rerun."""
