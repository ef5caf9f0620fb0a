"""Readers and writers for source tables, CSV, databases, saved results and scratch space."""
