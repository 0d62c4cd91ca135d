"""Whole-report plans built from the operators."""
