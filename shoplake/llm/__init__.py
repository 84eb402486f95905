"""Operators for preparing text corpora: filtering, deduplication, tokenising, sharding.

Nothing else in the package imports this subpackage, so it can be left out.
"""
