"""Readers for raw inputs, and read and publish operations for lake tables."""
