"""Readers and writers: position feeds, reference tables and the encounter tables."""
