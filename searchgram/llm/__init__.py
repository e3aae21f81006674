"""Operators for preparing large text corpora: sharding, de-duplication, filtering, tokenizing, packing."""
