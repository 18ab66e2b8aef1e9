"""Readers for stored tables, files, archives, message topics and the remote lookup service."""
