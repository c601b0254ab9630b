"""Whole analyses composed from the operators, and the writers that store their results."""
