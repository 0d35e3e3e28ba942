"""Readers for trip files, URLs, inline rows and stored tables."""
