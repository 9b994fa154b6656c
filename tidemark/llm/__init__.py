"""Preparing text corpora for language-model training: cleaning, matching, scoring and sharding.

Each module holds one operator with its own interface; ``jobs`` applies them to
stored ``documents``, ``benchmark`` and ``labels`` tables.
"""
