"""Operators that turn a raw document corpus into language-model training data.

Each module holds one operator with a general interface and the job that applies it to a folder
of tables. Nothing outside this subpackage imports it.
"""
