"""Operators that turn a raw corpus into training data. Nothing else in castline depends on them.

``queries`` applies each operator to a directory of tables with production settings.
"""
