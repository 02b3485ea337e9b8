"""Preparing text for language-model training: tokens, near copies, quality, shards and packing."""
