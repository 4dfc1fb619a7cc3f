"""Preparation of text, link and vector data for training language models."""
