"""Operators for preparing text corpora: scoring, deduplication, filtering, archives, tokens.

Each module holds one operator and works on any DataFrame with the named columns; ``jobs`` applies
them to tables on disk. Texts are read whole, null texts count as empty, and columns an operator
does not name are ignored, whatever they are called.
"""
