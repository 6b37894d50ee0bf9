"""tradestar: a Spark-native foreign-trade data mart.

The package reads normalized import/export tables, checks their integrity, resolves
exchange rates from stored provider responses, builds a star schema (five dimensions and
one fact) with gap-free surrogate keys, and answers the analytical questions asked of it,
on the star or directly on the source tables.  Every job is a composition of DataFrame
operations, so Catalyst plans and distributes the work.

Subpackages:

* ``sources``   - table specs, readers with declared schemas, JDBC access, stored-table layout
* ``functions`` - reusable column expressions (text case, exact percentages, type limits)
* ``operators`` - surrogate keys, key lookups, trade cleaning, exchange rates, integrity checks
* ``plans``     - the mart build and the analytical queries on the star and on the sources
* ``streaming`` - Structured Streaming versions of the running totals and validations
"""

__version__ = "0.1.0"
