"""Corpus operators: language, duplicates, tokens, quality, mixing, extraction and packing of documents."""
