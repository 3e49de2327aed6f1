"""Current trading signals: latest funding, persistent anomalies, spreads and breakeven rankings."""
