"""Incremental versions of the loads, with results independent of micro-batch boundaries."""
