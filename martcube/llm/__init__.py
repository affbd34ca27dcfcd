"""Training-data operators: fingerprints, scans, deduplication, search, packing and mixing.

Each module holds one operator as functions over DataFrames; ``jobs`` applies
them to a folder of tables (documents, pages, embeddings, labels).
"""
