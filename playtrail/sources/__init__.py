"""Readers for landing files and lookup tables."""
