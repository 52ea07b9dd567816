"""Amount texts in US notation to decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightlake.functions.text import col_

PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def parse_amount(text, scale: int = 2, precision: int = 18) -> Column:
    """Drop a leading ``R$``, spaces and thousands commas; a plain decimal with '.' as the
    point is cast to ``decimal(precision, scale)``, anything else ('n/d', blank) is NULL."""
    t = F.regexp_replace(F.trim(col_(text)), r"^R\$", "")
    t = F.regexp_replace(t, r"[\s, ]", "")
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast(f"decimal({precision},{scale})"))
