"""Preprocess the assembled subject table into the analysis table."""
