"""Whole jobs over a folder of tables: each takes a session and the folder and returns a DataFrame."""
