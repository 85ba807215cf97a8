"""Readers for files, landing folders and databases."""
