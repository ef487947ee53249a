"""Structured Streaming jobs that keep the weather tables current as lines land."""
