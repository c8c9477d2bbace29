"""Trained models that replace or extend the word-count lexicon."""
