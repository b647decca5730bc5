"""Parsing and validation of the four source domains."""
