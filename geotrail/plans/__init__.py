"""Analyses over fixes and POIs, and runnable jobs over a folder of tables."""
