"""Operators that turn raw documents into language-model training data.

Each module holds one operator with its own general interface; ``queries`` applies them to
the tables of a data folder.  Nothing else in the package imports this subpackage.
"""
