"""Brute-force Python reference implementations of the queries. They share no code with the library.

Each takes ``Tables`` and returns a list of dicts containing at least the query's columns.
"""
