"""Preparation of text, page and vector corpora for language-model training."""
