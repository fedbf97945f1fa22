"""Models trained on the access log, with their evaluation metrics."""
