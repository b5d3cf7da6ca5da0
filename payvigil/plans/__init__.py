"""Predefined queries. Each takes a session and a data directory, runs the library on its tables and returns a DataFrame.

Queries that write files also take an `output` location. It defaults to a scratch directory that exists for the
lifetime of the application.
"""
