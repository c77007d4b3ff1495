"""Shared column expressions used by the operators."""
