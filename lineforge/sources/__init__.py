"""Inputs and outputs: the landing zone catalog and plain text files."""
