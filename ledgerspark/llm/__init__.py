"""Operators that prepare text, web pages and vectors for language-model training.

Each module holds one operator with a general interface; ``jobs`` applies
them to a folder of tables with standard parameters.  Nothing else in the
library imports this package.
"""
