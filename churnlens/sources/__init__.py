"""Readers, writers and schemas for the raw and derived tables."""
