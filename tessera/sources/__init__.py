"""sources of the labelled-grid engine."""
