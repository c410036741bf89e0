"""Prepare text corpora for language-model training.

These operators are independent of the wearable-health jobs: they use the library's general
helpers, and nothing else in the library depends on them. They all process whole texts, treat null
as an empty string, and report positions as code point offsets with an exclusive end.
"""
