"""Analyses of the route network."""
