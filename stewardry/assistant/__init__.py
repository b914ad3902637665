"""Batch answering of natural-language governance questions."""
