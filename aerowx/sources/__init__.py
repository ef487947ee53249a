"""Readers and writers for the weather tables."""
