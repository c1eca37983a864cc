"""Audits and profiles that diagnose data quality issues, whereas the quality gates only block bad data."""
