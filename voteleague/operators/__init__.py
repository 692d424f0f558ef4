"""Relational building blocks the reports are made of."""
