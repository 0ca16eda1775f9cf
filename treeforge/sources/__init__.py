"""Readers for the input tables and for PMML model documents."""
