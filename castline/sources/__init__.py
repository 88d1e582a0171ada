"""Readers and writers for input tables, plain files and the tables that jobs maintain."""
