"""Normalised versions and the latest state of every vacancy."""
