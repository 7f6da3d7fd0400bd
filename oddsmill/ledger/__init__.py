"""The run log written by every load, and the run ledger aggregated from it."""
