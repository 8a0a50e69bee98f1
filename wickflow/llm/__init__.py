"""Text corpus preparation for language-model training: filtering, deduplication, privacy and packing.

The rest of the library does not import this package. Unless an operator documents otherwise, null text
is treated as an empty string, and an output column replaces an input column of the same name.
"""
