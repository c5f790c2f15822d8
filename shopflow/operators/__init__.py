"""Operators: DataFrame transforms over a `Tables` bundle."""
