"""Text preprocessing for LLM training: extraction, filtering, deduplication, search and packing."""
