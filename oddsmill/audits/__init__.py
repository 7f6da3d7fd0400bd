"""Data quality checks for landed feeds and stored tables.

Checks that compare a feed with the tables read both from `data_dir`, unless `tables_dir` gives
another location for the tables, such as the warehouse the feed is about to be loaded into.
"""
