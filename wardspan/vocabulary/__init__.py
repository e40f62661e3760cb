"""Concept sets, code lists and vocabulary audits."""
