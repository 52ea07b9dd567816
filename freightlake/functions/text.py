"""Text cleaning expressions: accent folding, digit extraction, tax IDs and customer keys.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented letters of Portuguese text and their unaccented forms, position by position.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
PLAIN = "aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCN"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_accents(c) -> Column:
    return F.translate(col_(c), ACCENTED, PLAIN)


def fold(c) -> Column:
    """Trimmed, lower-cased, accent-free text: the key for case- and accent-insensitive matching."""
    return F.lower(F.trim(strip_accents(c)))


def blank_to_null(c) -> Column:
    """Trimmed text, or NULL when blank."""
    t = F.trim(col_(c))
    return F.when(F.length(t) > 0, t)


def digits(c) -> Column:
    """Only the digits of a text (NULL stays NULL)."""
    return F.regexp_replace(col_(c), r"[^0-9]", "")


def strip_doc(c) -> Column:
    """Tax ID with punctuation . - /, spaces, tabs and no-break spaces removed."""
    return F.regexp_replace(col_(c), "[.\\-/ \\t\u00a0]", "")


def customer_key(doc, name) -> Column:
    """``cnpj:<14 digits>`` from the tax ID, else ``nome:<lower trimmed name>``, else NULL."""
    stripped = strip_doc(doc)
    clean_name = F.lower(F.trim(col_(name)))
    return (
        F.when(stripped.rlike(r"^[0-9]{14}$"), F.concat(F.lit("cnpj:"), stripped))
        .when(F.length(clean_name) > 0, F.concat(F.lit("nome:"), clean_name))
    )


def status_code(c) -> Column:
    """Status code: trimmed, lower-cased, '-' and spaces to '_'; blank is NULL."""
    code = F.translate(F.lower(F.trim(col_(c))), "- ", "__")
    return F.when(F.length(code) > 0, code)


def split_names(c) -> Column:
    """Split a recipient list on comma, semicolon, CR and LF into trimmed names,
    dropping blanks and the word null (any case)."""
    parts = F.transform(F.split(F.coalesce(col_(c), F.lit("")), r"[,;\r\n]"), lambda x: F.trim(x))
    return F.filter(parts, lambda x: (F.length(x) > 0) & (F.lower(x) != F.lit("null")))
