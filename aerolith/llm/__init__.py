"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
stored tables of a data folder. Nothing else in the library imports this
package.
"""
