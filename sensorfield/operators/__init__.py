"""Lazy DataFrame operators over reading tables."""
