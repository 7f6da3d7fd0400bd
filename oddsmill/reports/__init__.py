"""Exact reports on markets, prices, trades, positions and discussion."""
