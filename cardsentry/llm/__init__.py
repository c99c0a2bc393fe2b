"""Preparation of text, chat and embedding tables as training data for language models."""
