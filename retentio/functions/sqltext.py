"""Helpers that write the expected-result SQL kept beside each job.

Those queries state each job's result in SQL that DuckDB can run
over the same raw tables, registered as views under their table names.
Tests compare every job with its query. Money is compared
exactly, so ratios are rounded with integer arithmetic here rather than
through floating point.
"""

from __future__ import annotations

from retentio.functions.expressions import STATE_NAMES


def state_case(column: str) -> str:
    """CASE expression mapping state codes to names, unknown codes passing through."""
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in STATE_NAMES.items())
    return f"(CASE {column} {whens} ELSE {column} END)"


def cents(x: str) -> str:
    """A two-place decimal as an integer number of cents."""
    return f"CAST(round(({x}) * 100) AS HUGEINT)"


def half_up(n: str, d: str) -> str:
    """round(100 * n / d) / 100 half away from zero for integers n, d; NULL when d is 0 or NULL."""
    n_, d_ = f"CAST(({n}) AS HUGEINT)", f"CAST(({d}) AS HUGEINT)"
    q = f"sign({n_}) * sign({d_}) * ((200 * abs({n_}) + abs({d_})) // (2 * abs({d_})))"
    return f"(CASE WHEN {d_} = 0 THEN NULL ELSE CAST(CAST({q} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END)"


def money_ratio(num: str, den: str) -> str:
    """round(num / den, 2) for two-place decimals num and den."""
    return half_up(cents(num), cents(den))


def money_per_count(num: str, count: str) -> str:
    """round(num / count, 2) for a two-place decimal and an integer count."""
    return half_up(cents(num), f"100 * ({count})")


def percent(part: str, whole: str) -> str:
    """round(part * 100 / whole, 2) for integers."""
    return half_up(f"100 * ({part})", whole)


def parse_date(text: str) -> str:
    """Calendar date of 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd' text, else NULL."""
    return (f"CAST(coalesce(try_strptime({text}, '%Y-%m-%d %H:%M:%S'), "
            f"try_strptime({text}, '%Y-%m-%d')) AS DATE)")


def month(d: str) -> str:
    return f"CAST(date_trunc('month', {d}) AS DATE)"


def month_diff(start: str, end: str) -> str:
    return f"CAST((year({end}) * 12 + month({end})) - (year({start}) * 12 + month({start})) AS INTEGER)"
