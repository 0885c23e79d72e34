"""Preparation of training text for language models: scoring, filtering,
near-duplicate removal, personal data, mixing and tokenization."""
