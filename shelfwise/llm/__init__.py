"""Corpus jobs for language-model training data: filtering, de-duplication, mixing, sharding, archives."""
