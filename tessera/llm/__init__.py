"""Text-corpus operators: sharding, deduplication, quality, tokenising, packing, search."""
