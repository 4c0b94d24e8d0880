"""Corpus preparation for language model training. Not required by the rest of the library."""
