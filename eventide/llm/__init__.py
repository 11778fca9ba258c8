"""Operators that prepare text corpora and web pages for language-model training."""
