"""Lookups by time, outcome, token, wallet, transaction, market, event, author or slug.

The ``read_`` jobs query existing tables. Given any combination of filters, they run a single query,
with partition and row group pruning when reading a warehouse. Without filters, they process a
table of requests as a batch. The other jobs first optimize the layout of a directory's stored
table for these lookups, then run some representative queries.
"""
