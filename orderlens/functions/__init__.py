"""Column expressions built only from ``pyspark.sql.functions``.

They run inside whole-stage code generation; none calls back into Python.
"""

from orderlens.functions.calendar import (
    day_number, day_of_week, month_label, year_month,
)
from orderlens.functions.numeric import (
    money, ratio_rounded, safe_divide,
)
from orderlens.functions.parse import (
    b2b_flag, coerce_amount, coerce_quantity, customer_key, is_cancelled,
    parse_order_date, postal_code_number,
)
from orderlens.functions.text import (
    default_label, fold_spaces_lower, null_na_tokens, strip_text, title_case,
)

__all__ = [
    "b2b_flag", "coerce_amount", "coerce_quantity", "customer_key", "day_number", "day_of_week",
    "default_label", "fold_spaces_lower", "is_cancelled", "money", "month_label", "null_na_tokens",
    "parse_order_date", "postal_code_number", "ratio_rounded", "safe_divide", "strip_text",
    "title_case", "year_month",
]
