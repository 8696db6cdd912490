"""Preparation of training text: tokens, duplicates, languages, packing, shards and scans."""
