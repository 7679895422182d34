"""Operators for cleaning and preparing text corpora at scale."""
