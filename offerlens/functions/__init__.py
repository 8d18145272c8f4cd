"""Shared Column expressions used across operators."""
