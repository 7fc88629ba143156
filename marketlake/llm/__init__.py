"""Operators that prepare text corpora for training: quality, safety, de-duplication, mixing, output."""
