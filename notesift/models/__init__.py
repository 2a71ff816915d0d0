"""Pluggable models for sentence text, with simple built-in defaults that need no downloads."""
