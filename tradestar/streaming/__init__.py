"""Structured Streaming jobs: running totals and validation as trades arrive.

Trades arrive as a stream of files.  Each micro-batch stores what its trades change: the first
distinct row of an id is counted (+1); when a differing row arrives for an id already counted,
that count is withdrawn (-1).  Later batches look their ids up in what earlier ones stored.
The sinks run in ``foreachBatch`` and write one committed version per
micro-batch, derived from the previous batch's version, so a replayed batch after a stop
writes the same result again and nothing is counted twice.
"""
