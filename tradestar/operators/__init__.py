"""Operators: surrogate keys, key lookups, trade cleaning, exchange rates, integrity."""
