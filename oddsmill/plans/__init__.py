"""Batch loads that validate each feed and merge it into the warehouse."""
