"""Graph analytics jobs over patient and doctor networks."""
