"""Resolve URIs to tracks and report on the lookup service calls."""
