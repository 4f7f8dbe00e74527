"""Column expressions shared by the operators. All run inside the JVM."""

from panelcraft.functions.labels import count_label, month_label, signed_percent_label, weight_label
from panelcraft.functions.values import (
    MONTH_LABELS,
    first_of_month,
    month_number,
    parsed_number,
    ratio,
    relative_change,
)

__all__ = [
    "MONTH_LABELS",
    "count_label",
    "first_of_month",
    "month_label",
    "month_number",
    "parsed_number",
    "ratio",
    "relative_change",
    "signed_percent_label",
    "weight_label",
]
