"""Analyses of vacancy histories, employers, pay and market structure."""
