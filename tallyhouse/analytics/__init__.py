"""Analytics for votes, bounties, threads, authors and tags.

Unless documented otherwise, ``posts`` and ``votes`` are the current record versions from ``plans.current``.
"""
