"""Relational, delivery and data-quality operators over trip frames."""
