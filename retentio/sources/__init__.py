"""Readers and writers for the raw export tables."""
