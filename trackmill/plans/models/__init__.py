"""Catalog models: popularity regression and market footprint clustering."""
