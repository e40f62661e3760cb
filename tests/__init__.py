"""Tests for the library. All patients and records are synthetic."""
