"""streaming of the labelled-grid engine."""
