"""Structured Streaming jobs that read from landing zones. All jobs retain late-arriving data and resume on restart."""
