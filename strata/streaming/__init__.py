"""Structured Streaming ingestion and hops between table layers."""
