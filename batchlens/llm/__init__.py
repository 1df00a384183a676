"""Preparation of text corpora, web pages and embeddings for model training."""
