"""Alerting: analytics jobs write alerts to an outbox table, and a separate job delivers them."""
