"""Operators for preparing language-model training data with Spark.

Each module holds one operator; :mod:`orderlens.llm.queries` applies them to
whole stored tables.  Nothing else in the library depends on this package.
"""
