"""Column expressions: rounding, money formatting, month arithmetic, labels and bands."""

from . import columns, periods

__all__ = ["columns", "periods"]
