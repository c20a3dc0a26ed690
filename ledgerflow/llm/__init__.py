"""Jobs that prepare text and embeddings for training language models.

Each module holds one operator over a DataFrame of documents or vectors; ``queries``
applies them to the stored tables. Nothing else in the library imports this package.
"""
