"""Operators that prepare text corpora for training: dedup, mixing, tokens, language, toxicity, search."""
