"""Preparation of language-model training text: classify, de-duplicate, mix, tokenise and pack."""
