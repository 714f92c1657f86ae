"""Whole jobs: each function reads the tables under a folder and returns one result DataFrame."""
