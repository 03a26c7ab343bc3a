"""Text columns: blanks, names, labels, title case and HTML labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aulaflow import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_blank(c: Column | str, default: str = "0") -> Column:
    """NULL or '' text becomes ``default``."""
    x = _col(c)
    return F.coalesce(F.nullif(x, F.lit("")), F.lit(default))


def strip(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def full_name(first: Column | str, last: Column | str) -> Column:
    """'first last', a NULL part read as ''."""
    return F.concat_ws("", F.coalesce(_col(first), F.lit("")), F.lit(" "),
                       F.coalesce(_col(last), F.lit("")))


def yes_no(flag: Column, yes: str = config.YES, no: str = config.NO) -> Column:
    """Boolean to the report's yes/no label; NULL reads as no."""
    return F.when(flag, F.lit(yes)).otherwise(F.lit(no))


def title_case(c: Column | str) -> Column:
    """Names as the platform stores them.

    Surrounding white space is removed and inner runs become one space; then
    every letter that starts the text or follows a character that is neither
    a letter nor a digit is upper case and every other letter lower case,
    by Unicode rules: 'MARÍA-JOSÉ  PEÑA' gives 'María-José Peña'.
    """
    s = F.lower(F.regexp_replace(strip(c), r"\s+", " "))
    # Alternate runs of letters/digits and runs of anything else.
    tokens = F.regexp_extract_all(s, F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"), 0)
    cap = F.transform(tokens, lambda t: F.concat(F.upper(F.substring(t, 1, 1)),
                                                 F.substring(t, 2, 1 << 30)))
    return F.when(s.isNotNull(), F.array_join(cap, ""))


def labelled_value(html: Column | str, label: str) -> Column:
    """Text written after ``label`` in an HTML description.

    If the description contains ``label`` (case-sensitive), the first run of
    characters other than '<' after it, once HTML tags and white space are
    skipped, without surrounding white space; otherwise the description
    unchanged (NULL stays NULL).
    """
    h = _col(html)
    value = F.regexp_extract(h, f"(?s)\\Q{label}\\E(?:\\s|<[^>]*>)*+([^<]*)", 1)
    return F.when(F.instr(h, label) > 0, strip(value)).otherwise(h)


def decode_module(module: Column | str) -> Column:
    """Module name to its report label."""
    m = _col(module)
    expr = None
    for name, label in config.MODULE_LABELS.items():
        expr = (F.when(m == name, F.lit(label)) if expr is None
                else expr.when(m == name, F.lit(label)))
    return expr
