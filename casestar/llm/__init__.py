"""Operators that prepare training text: filtering, de-duplication, masking, tokens and packing."""
