"""Sinks with all-or-nothing writes across job failures and restarts."""
