"""End-to-end batch pipelines that process the three datasets through the medallion layers."""
