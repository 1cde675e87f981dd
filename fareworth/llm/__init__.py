"""Preparation of training text for language models, as Spark jobs.

Nothing else in the library imports this package. Each module holds one
operator; ``jobs`` applies them to the tables of a data folder.
"""
