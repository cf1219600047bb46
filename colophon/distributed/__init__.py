"""Skew-resistant joins, rankings and graph algorithms."""
