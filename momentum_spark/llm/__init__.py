"""Operators for preparing training text: quality, de-duplication, licences, mixing and packing."""
