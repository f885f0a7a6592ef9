"""Readers and writers for the raw tables and the stores built from them."""
