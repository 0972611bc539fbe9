"""Reusable DataFrame operators: ranking, null-aware exclusion, graph walks, sketches."""
