"""Transformations for the Bronze, Silver and Gold layers, and the quality gates between them."""
