"""Prepare text and embeddings for training language models: filter, deduplicate, redact, tokenise and pack."""
