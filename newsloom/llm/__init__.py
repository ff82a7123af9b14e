"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and archives.

Nothing else in the library depends on this package. Its operators take a DataFrame of documents and read only the
columns that they specify. ``queries`` applies them to landed tables.
"""
