"""Models that train on older posts and score newer ones.

Each job saves its model in the lakehouse's ``models`` directory, scores with the saved model, and writes the scores
and evaluation metrics alongside it.
"""
