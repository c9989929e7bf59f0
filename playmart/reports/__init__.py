"""Analytical reports on listening activity, built on the star schema."""
