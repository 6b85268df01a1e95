"""Operators that prepare text corpora for training: filtering, de-duplication, packing, archives."""
