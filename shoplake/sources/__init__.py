"""Readers for landing feeds, raw landing files and run results."""
