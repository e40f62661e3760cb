"""Readers for the clinical tables and writers for results."""
