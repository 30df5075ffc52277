"""Column expressions shared by the models: strict casts, money and guarded
ratios."""

from roastlab.functions.columns import (
    floor_zero,
    label,
    money,
    ratio,
    strict_cast,
    blank_to_null,
)

__all__ = ["floor_zero", "label", "money", "ratio", "strict_cast", "blank_to_null"]
