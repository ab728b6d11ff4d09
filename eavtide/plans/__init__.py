"""Runnable jobs over a data folder: each reads the tables it needs and returns a DataFrame."""
