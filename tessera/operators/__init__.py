"""operators of the labelled-grid engine."""
