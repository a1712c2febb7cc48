"""Operators for preparing text corpora that language models are trained on.

Nothing else in the library depends on this subpackage.
"""
