"""Training-data preparation: cleaning, deduplicating, mixing and tokenizing a text corpus.

Each module holds one operator that takes and returns DataFrames. ``queries``
applies them to whole tables. Nothing outside this folder imports it.
"""
