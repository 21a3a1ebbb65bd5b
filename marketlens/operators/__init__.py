"""Reusable DataFrame operators: global ranking, null-aware anti join, ordered admission."""
