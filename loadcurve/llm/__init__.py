"""Operators and queries that prepare text, web pages and vectors as training data.

Each module holds one operator with a general interface and the query that applies it to a
folder of landed tables. Nothing outside this subpackage imports it.
"""
