"""Ingestion of archives and raw files into topics, and the end-to-end pipeline through to the flat CSV."""
