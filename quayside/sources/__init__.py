"""Readers: input tables, landed files and staged tables."""
