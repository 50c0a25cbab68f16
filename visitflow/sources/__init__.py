"""Readers and writers for the visit exports and derived tables."""
