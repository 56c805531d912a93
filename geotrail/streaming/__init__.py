"""Incremental jobs over raw trajectory files arriving in a landing folder."""
