"""Column expressions shared by every job.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Brazilian state codes and their names, in the order the marketplace lists them.
STATE_NAMES: dict[str, str] = {
    "AC": "Acre",
    "AL": "Alagoas",
    "AP": "Amapá",
    "AM": "Amazonas",
    "BA": "Bahia",
    "CE": "Ceará",
    "DF": "Distrito Federal",
    "ES": "Espírito Santo",
    "GO": "Goiás",
    "MA": "Maranhão",
    "MT": "Mato Grosso",
    "MS": "Mato Grosso do Sul",
    "MG": "Minas Gerais",
    "PA": "Pará",
    "PB": "Paraíba",
    "PR": "Paraná",
    "PE": "Pernambuco",
    "PI": "Piauí",
    "RJ": "Rio de Janeiro",
    "RN": "Rio Grande do Norte",
    "RS": "Rio Grande do Sul",
    "RO": "Rondônia",
    "RR": "Roraima",
    "SC": "Santa Catarina",
    "SP": "São Paulo",
    "SE": "Sergipe",
    "TO": "Tocantins",
}

# Modelled return on ad spend per channel; any other channel gets DEFAULT_CHANNEL_FACTOR.
CHANNEL_FACTORS: dict[str, str] = {
    "organic": "4.2",
    "email": "3.8",
    "referral": "3.1",
    "paid_social": "2.4",
    "tiktok": "1.8",
}
DEFAULT_CHANNEL_FACTOR = "2.0"

# Order statuses the marketplace documents; anything else is a data error.
ACCEPTED_STATUSES = (
    "delivered",
    "shipped",
    "processing",
    "invoiced",
    "approved",
    "unavailable",
    "canceled",
    "created",
)

# Ad channels the spend export documents.
ACCEPTED_CHANNELS = ("paid_social", "organic", "referral", "tiktok", "email")

# Text an export writes where a value is missing.
MISSING_TOKENS = ("", "NA")

_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?$"
_STRICT_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def state_name(code: str, names: dict[str, str] | None = None) -> Column:
    """Full state name for the code in column ``code``; matching is exact, unknown codes pass through.

    Built as one SQL CASE expression, so the whole mapping costs a single
    call into the JVM when the plan is built.
    """
    names = STATE_NAMES if names is None else names
    quoted = f"`{code}`"
    whens = " ".join(
        "WHEN '{}' THEN '{}'".format(k.replace("'", "''"), v.replace("'", "''")) for k, v in names.items()
    )
    return F.expr(f"CASE {quoted} {whens} ELSE {quoted} END")


def text_to_date(text: str | Column) -> Column:
    """Calendar date of ``yyyy-MM-dd[ HH:mm:ss]`` text; anything else is NULL."""
    c = col(text)
    return F.when(c.rlike(_TIMESTAMP_TEXT), F.substring(c, 1, 10).try_cast("date"))


def iso_date(text: str | Column) -> Column:
    """Date of strict ``yyyy-MM-dd`` text; other forms (``dd/MM/yyyy``) are NULL."""
    c = col(text)
    return F.when(c.rlike(_DATE_TEXT), c.try_cast("date"))


def strict_timestamp(text: str | Column) -> Column:
    """Timestamp of strict ``yyyy-MM-dd HH:mm:ss`` text, else NULL."""
    c = col(text)
    return F.when(c.rlike(_STRICT_TIMESTAMP_TEXT), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")))


def month_start(d: str | Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(col(d), "month")


def month_index(d: str | Column) -> Column:
    c = col(d)
    return F.year(c) * 12 + F.month(c)


def month_offset(start: str | Column, end: str | Column) -> Column:
    """Calendar months from ``start`` to ``end``: 31 January to 1 February is 1."""
    return month_index(end) - month_index(start)


def money(x: str | Column) -> Column:
    """Exact decimal money with two places."""
    return col(x).cast("decimal(38,2)")


def round_half_up(x: str | Column, places: int = 2) -> Column:
    """Round a decimal half away from zero and fix the scale."""
    return F.round(col(x), places).cast(f"decimal(38,{places})")


def ratio(num: str | Column, den: str | Column, places: int = 2, scale_by: int = 1) -> Column:
    """``num * scale_by / den`` rounded half away from zero; NULL for a zero or NULL denominator.

    The numerator is widened to ``decimal(28,2)`` first so the exact quotient
    keeps ten or more places before rounding.
    """
    n = col(num).cast("decimal(28,2)")
    if scale_by != 1:
        n = (n * F.lit(scale_by)).cast("decimal(28,2)")
    d = col(den)
    q = F.when(d != 0, F.try_divide(n, d))
    return round_half_up(q, places)


def item_revenue(price: str | Column, freight: str | Column) -> Column:
    """Price plus freight; NULL if either is NULL."""
    return col(price) + col(freight)


def channel_factor(channel: str | Column, factors: dict[str, str] | None = None,
                   default: str = DEFAULT_CHANNEL_FACTOR) -> Column:
    """Decimal revenue multiplier of an ad channel (exact, case-sensitive)."""
    factors = CHANNEL_FACTORS if factors is None else factors
    c = col(channel)
    expr = None
    for name, factor in factors.items():
        lit = F.lit(factor).cast("decimal(4,2)")
        expr = F.when(c == name, lit) if expr is None else expr.when(c == name, lit)
    fallback = F.lit(default).cast("decimal(4,2)")
    return fallback if expr is None else expr.otherwise(fallback)


def modelled_revenue(channel: str | Column, spend: str | Column,
                     factors: dict[str, str] | None = None) -> Column:
    """Spend times the channel factor, rounded per row to cents."""
    return round_half_up(col(spend) * channel_factor(channel, factors))


def repeat_flag(orders: str | Column) -> Column:
    """1 for more than one order, else 0."""
    return F.when(col(orders) > 1, F.lit(1)).otherwise(F.lit(0)).cast("int")


def missing_to_null(text: str | Column, tokens=MISSING_TOKENS) -> Column:
    """NULL for the export's missing-value tokens, the text unchanged otherwise."""
    c = col(text)
    return F.when(~c.isin(*tokens), c)


def normalized_text(text: str | Column) -> Column:
    """Lower-case text with outer white space trimmed and inner runs collapsed to one space."""
    c = F.regexp_replace(col(text), r"(?U)\s+", " ")
    c = F.regexp_replace(c, r"^ | $", "")
    return F.lower(c)


@functools.cache
def _accent_folding() -> tuple[str, str]:
    """All characters that decompose to one base letter with marks, and their base letters."""
    source, target = [], []
    for ch in map(chr, range(0xC0, sys.maxunicode + 1)):
        if unicodedata.decomposition(ch):
            base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
            if len(base) == 1 and base != ch:
                source.append(ch)
                target.append(base)
    return "".join(source), "".join(target)


def strip_accents(text: str | Column) -> Column:
    """Text with accents removed: decomposed letters lose their combining marks."""
    folded = F.translate(col(text), *_accent_folding())
    return F.regexp_replace(folded, r"\p{M}+", "")
