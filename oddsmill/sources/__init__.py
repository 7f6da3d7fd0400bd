"""Data sources and sinks: feeds, landing directories and the warehouse."""
