"""DataFrame operators that take their keys, measures and thresholds as arguments."""
