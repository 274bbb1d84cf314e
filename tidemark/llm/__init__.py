"""Operations of a training-data pipeline: filtering, near duplicates, leaks, secrets, tokens.

Each module holds one operator with its own parameters and, below it, a thin
query over the corpus tables.  Nothing else in the library imports this package.
"""
