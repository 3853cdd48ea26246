"""Training-data operators over tables of texts, conversations and embeddings.

Each module holds one operator (or a helper that several share) as functions
from DataFrames to DataFrames; ``queries`` applies them to landed tables.
"""
