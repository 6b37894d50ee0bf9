"""Operators that prepare text corpora for language-model training.

Each module holds one operator on a DataFrame of documents; :mod:`tradestar.llm.jobs` runs
them over a folder of tables.  Nothing else in the package imports this subpackage.
"""
