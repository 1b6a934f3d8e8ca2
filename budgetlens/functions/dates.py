"""Date parsing and dashboard period presets as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats tried, in order, for user-typed dates.
USER_DATE_FORMATS = ["yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy", "yyyy/MM/dd"]

# Period preset keys understood by ``resolve_preset``.
PRESETS = ["today", "yesterday", "this_week", "last_week", "last_7_days", "last_30_days",
           "last_60_days", "last_90_days", "this_month", "this_quarter", "this_year",
           "last_month", "last_quarter", "last_year", "custom_range"]

COMPARISONS = ["previous_period", "previous_month", "previous_quarter", "previous_year",
               "previous_year_ytd", "custom_comparison", "no_comparison"]


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def parse_user_date(text) -> Column:
    """First format that reads the text wins; null when none does."""
    return F.coalesce(*[F.try_to_date(_c(text), f) for f in USER_DATE_FORMATS])


def parse_iso_date(text) -> Column:
    t = _c(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def quarter_start(d) -> Column:
    return F.make_date(F.year(d), (F.quarter(d) - 1) * 3 + 1, F.lit(1))


def resolve_preset(preset, as_of, custom_start, custom_end) -> dict[str, Column]:
    """StartDate, EndDate and IsFallback columns of a preset key relative to ``as_of``.

    ``custom_start`` / ``custom_end`` are the already parsed custom bounds (see
    ``parse_user_date``; parse them in an earlier projection so the parse is not
    repeated in every branch).  Unknown keys (including case or padding variants) and
    unreadable custom dates fall back to the last 30 days.
    """
    p, d = _c(preset), _c(as_of)
    month_start = F.trunc(d, "month")
    q_start = quarter_start(d)
    year_start = F.trunc(d, "year")
    monday = F.date_sub(d, F.weekday(d))
    cs, ce = _c(custom_start), _c(custom_end)
    custom_ok = (p == "custom_range") & cs.isNotNull() & ce.isNotNull()
    ranges = {
        "today": (d, d),
        "yesterday": (F.date_sub(d, 1), F.date_sub(d, 1)),
        "this_week": (monday, d),
        "last_week": (F.date_sub(monday, 7), F.date_sub(monday, 1)),
        "last_7_days": (F.date_sub(d, 6), d),
        "last_30_days": (F.date_sub(d, 29), d),
        "last_60_days": (F.date_sub(d, 59), d),
        "last_90_days": (F.date_sub(d, 89), d),
        "this_month": (month_start, d),
        "this_quarter": (q_start, d),
        "this_year": (year_start, d),
        "last_month": (F.add_months(month_start, -1), F.date_sub(month_start, 1)),
        "last_quarter": (F.add_months(q_start, -3), F.date_sub(q_start, 1)),
        "last_year": (F.add_months(year_start, -12), F.date_sub(year_start, 1)),
    }
    start, end = F.when(custom_ok, F.least(cs, ce)), F.when(custom_ok, F.greatest(cs, ce))
    for key, (a, b) in ranges.items():
        start = start.when(p == key, a)
        end = end.when(p == key, b)
    known = custom_ok | p.isin(*ranges.keys())
    return {"StartDate": start.otherwise(F.date_sub(d, 29)), "EndDate": end.otherwise(d),
            "IsFallback": ~F.coalesce(known, F.lit(False))}


def comparison_range(kind, start, end, compare_start, compare_end) -> dict[str, Column]:
    """CompareStart and CompareEnd columns of a comparison kind; both null for none/unknown.

    ``compare_start`` / ``compare_end`` are the already parsed custom bounds (``parse_iso_date``).
    """
    k, s, e = _c(kind), _c(start), _c(end)
    length = F.datediff(e, s) + 1
    s_month = F.trunc(s, "month")
    s_q = quarter_start(s)
    cs, ce = _c(compare_start), _c(compare_end)
    custom_ok = (k == "custom_comparison") & cs.isNotNull() & ce.isNotNull()
    ranges = {
        "previous_period": (F.date_sub(s, length), F.date_sub(s, 1)),
        "previous_month": (F.add_months(s_month, -1), F.date_sub(s_month, 1)),
        "previous_quarter": (F.add_months(s_q, -3), F.date_sub(s_q, 1)),
        "previous_year": (F.add_months(s, -12), F.add_months(e, -12)),
        "previous_year_ytd": (F.add_months(s, -12), F.add_months(e, -12)),
    }
    a_out, b_out = F.when(custom_ok, F.least(cs, ce)), F.when(custom_ok, F.greatest(cs, ce))
    for key, (a, b) in ranges.items():
        a_out = a_out.when(k == key, a)
        b_out = b_out.when(k == key, b)
    return {"CompareStart": a_out, "CompareEnd": b_out}


def days_between(start, end) -> Column:
    """Days in an inclusive range."""
    return F.datediff(_c(end), _c(start)) + 1


def validate_date_range(start: str, end: str) -> tuple:
    """Parse an ISO date range given as parameters; raises ValueError when unreadable or reversed."""
    import datetime as dt

    s, e = dt.date.fromisoformat(str(start).strip()), dt.date.fromisoformat(str(end).strip())
    if s > e:
        raise ValueError(f"start date {s} is after end date {e}")
    return s, e
