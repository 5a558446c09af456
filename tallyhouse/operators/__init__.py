"""Generic DataFrame transformations, independent of the post and vote schemas.

Each one keeps its tasks balanced when the data is heavily skewed towards a single key.
"""
