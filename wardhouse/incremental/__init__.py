"""Incremental jobs that apply the update feeds to stored tables in batches."""
