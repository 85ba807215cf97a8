"""Catalog tables and views in a shared folder."""
