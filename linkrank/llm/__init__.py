"""Preparation of training text: scoring, de-duplication, mixing, tokens and chat formatting."""
