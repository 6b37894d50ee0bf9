"""Reusable column expressions built from Spark's built-in functions."""

from .numeric import percent_half_up, rounded_quotient
from .text import capitalized, uppercase_columns, word_title

__all__ = ["capitalized", "percent_half_up", "rounded_quotient", "uppercase_columns",
           "word_title"]
