"""plans of the labelled-grid engine."""
