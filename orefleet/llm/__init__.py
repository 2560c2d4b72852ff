"""Operators that prepare training text: scores, duplicates, scans, mixing and tokenizing."""
