"""functions of the labelled-grid engine."""
