"""Full-history analyses of anomaly onset, propagation, decay and returns."""
