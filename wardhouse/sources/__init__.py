"""Data sources and sinks: CSV files, extracts, feeds, the delivery archive and the data lake."""
