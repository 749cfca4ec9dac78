"""Column expression helpers for strings, JSON, timestamps, numbers and vacancy fields."""
