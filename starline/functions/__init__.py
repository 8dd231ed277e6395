"""Column expressions: safe key casts, labels and measures."""

from starline.functions.casts import int_key_failed, lax_int, lenient_double, safe_int
from starline.functions.labels import full_name, item_number, joined_label, label, quarter_label
from starline.functions.measures import amount, quantity_remaining

__all__ = [
    "amount",
    "full_name",
    "int_key_failed",
    "item_number",
    "joined_label",
    "label",
    "lax_int",
    "lenient_double",
    "quantity_remaining",
    "quarter_label",
    "safe_int",
]
