"""Models trained on the cleaned records."""
