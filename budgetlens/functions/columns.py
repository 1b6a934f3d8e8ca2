"""Scalar column expressions: safe arithmetic, KPI ratios, name parsing and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(col(numerator).cast("double"), col(denominator).cast("double")),
                      F.lit(0.0))


def ratio_or_null(numerator, denominator) -> Column:
    """numerator / denominator as double, null when the denominator is 0 or null."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def pct_change(current, previous, zero_base=None) -> Column:
    """(current - previous) / |previous| x 100; ``zero_base`` when previous is 0 or null."""
    prev = col(previous).cast("double")
    changed = (col(current).cast("double") - prev) / F.abs(prev) * 100.0
    return F.when(prev.isNotNull() & (prev != 0), changed).otherwise(
        F.lit(zero_base).cast("double"))


# All characters that Unicode counts as white space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (any Unicode white space, not only blanks).

    Trimming looks at the ends only; a regular expression would try every blank inside the text.
    """
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def blank_to(c, default: str = UNKNOWN) -> Column:
    """Null or empty text becomes ``default``; other text is kept exactly."""
    c = col(c)
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def _try_double(c) -> Column:
    return col(c).try_cast("double")


def finite_or_zero(c) -> Column:
    v = col(c)
    return F.when(v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")), F.lit(0.0)).otherwise(v)


def numeric_text(c) -> Column:
    """Text metric -> double: null, empty, non-numeric ('-', 'NaN') and infinities read as 0."""
    return finite_or_zero(_try_double(strip_ws(c)))


# --- KPI ratios ------------------------------------------------------------------------

def kpi_columns(impressions="Impressions", clicks="Clicks", spend="Spend",
                conversions="Conversions", value="ConversionValue") -> dict[str, Column]:
    """CTR, CPC, ConvRate, CPA, ROAS and Profit from (summed) measures; 0 for a zero base."""
    return {
        "CTR": ratio(clicks, impressions),
        "CPC": ratio(spend, clicks),
        "ConvRate": ratio(conversions, clicks),
        "CPA": ratio(spend, conversions),
        "ROAS": ratio(value, spend),
        "Profit": col(value).cast("double") - col(spend).cast("double"),
    }


# --- Ad group and campaign naming conventions -----------------------------------------

def adgroup_category(adgroup) -> Column:
    """Category of a 'Category | Product' ad group name (text before the first pipe)."""
    n = strip_ws(adgroup)
    return (F.when(n == "", F.lit(UNKNOWN))
            .when(F.instr(n, "|") > 0, strip_ws(F.substring_index(n, "|", 1)))
            .otherwise(F.regexp_extract(n, r"(?U)^(\S+)", 1)))


def adgroup_product(adgroup) -> Column:
    """Product group of a 'Category | Product' name (text after the first pipe, later pipes kept)."""
    n = strip_ws(adgroup)
    after = F.substr(n, F.instr(n, "|") + 1)
    return (F.when(n == "", F.lit(UNKNOWN))
            .when(F.instr(n, "|") > 0, strip_ws(after))
            .otherwise(n))


# Keyword lists of the campaign-type rule, checked in this order; first match wins.
BRAND_KEYWORDS = ["brand", "marka", "branded"]
SHOPPING_KEYWORDS = ["shopping", "pla", "alisveris", "alışveriş"]
PMAX_KEYWORDS = ["pmax", "performance max", "performans max"]


def _contains_any(text: Column, words) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | (F.instr(text, w) > 0)
    return cond


def campaign_type(campaign) -> Column:
    """Brand, Shopping, Performance Max or Generic by substring keywords of the lower-cased name."""
    n = F.lower(col(campaign))
    return (F.when(_contains_any(n, BRAND_KEYWORDS), "Brand")
            .when(_contains_any(n, SHOPPING_KEYWORDS), "Shopping")
            .when(_contains_any(n, PMAX_KEYWORDS), "Performance Max")
            .otherwise("Generic"))


# Budget factors tried per campaign type.
SCENARIO_FACTORS = {
    "Brand": [0.75, 0.90, 1.0, 1.10, 1.25],
    "Shopping": [0.5, 0.75, 1.0, 1.2, 1.5],
    "Performance Max": [0.6, 0.8, 1.0, 1.25, 1.5],
    "Generic": [0.5, 0.75, 1.0, 1.2, 1.5],
}


def scenario_factors(ctype) -> Column:
    """Array of budget factors for a campaign type column."""
    c = col(ctype)
    expr = F.array(*[F.lit(x) for x in SCENARIO_FACTORS["Generic"]])
    for name in ("Performance Max", "Shopping", "Brand"):
        expr = F.when(c == name, F.array(*[F.lit(x) for x in SCENARIO_FACTORS[name]])).otherwise(expr)
    return expr


# --- Calendar --------------------------------------------------------------------------

SEASON_MULTIPLIER = {"Winter": 1.15, "Spring": 1.05, "Summer": 0.95, "Autumn": 1.10}
HOLIDAY_MULTIPLIER = 1.20
PRE_HOLIDAY_MULTIPLIER = 1.20
POST_HOLIDAY_MULTIPLIER = 0.95


def season(date) -> Column:
    m = F.month(col(date))
    return (F.when(m.isin(12, 1, 2), "Winter").when(m.isin(3, 4, 5), "Spring")
            .when(m.isin(6, 7, 8), "Summer").when(m.isin(9, 10, 11), "Autumn")
            .otherwise("Unknown"))


def season_multiplier(season_col) -> Column:
    s = col(season_col)
    out = F.lit(1.0)
    for name, mult in SEASON_MULTIPLIER.items():
        out = F.when(s == name, F.lit(mult)).otherwise(out)
    return out


def iso_week_label(date) -> Column:
    """'yyyy-MM-dd/yyyy-MM-dd' of the Monday and Sunday of the week containing ``date``."""
    monday = F.date_sub(col(date), F.weekday(col(date)))
    return F.concat(F.date_format(monday, "yyyy-MM-dd"), F.lit("/"),
                    F.date_format(F.date_add(monday, 6), "yyyy-MM-dd"))


# --- Labels ----------------------------------------------------------------------------

# Readable names of numeric channel codes (English, Turkish); other values pass through.
CHANNEL_LABELS = {
    "2": ("Google Search (2)", "Google Arama (2)"),
    "3": ("Google Display Network (3)", "Google Görüntülü Reklam Ağı (3)"),
    "6": ("YouTube (6)", "YouTube (6)"),
}


def channel_label(channel, turkish: bool = False) -> Column:
    c = col(channel)
    out = c
    for code, (en, tr) in CHANNEL_LABELS.items():
        out = F.when(c == code, F.lit(tr if turkish else en)).otherwise(out)
    return out


def roas_status(roas, target: float, strict_above: bool = False) -> Column:
    r = col(roas)
    above = (r > 1.10 * target) if strict_above else (r >= 1.10 * target)
    return (F.when(above, "Above Target").when(r >= 0.90 * target, "On Target")
            .otherwise("Below Target"))


def action_canonical(action) -> Column:
    """increase / reduce / maintain / review / unknown by keywords of an action text."""
    a = F.lower(F.coalesce(col(action), F.lit("")))
    return (F.when(F.instr(a, "increase") > 0, "increase")
            .when(F.instr(a, "reduce") > 0, "reduce")
            .when(F.instr(a, "maintain") > 0, "maintain")
            .when(F.instr(a, "review") > 0, "review")
            .otherwise("unknown"))


def first_column(df, candidates: list[str]) -> str | None:
    """The first candidate present in ``df``, matching case-, space- and underscore-insensitively."""
    def norm(name: str) -> str:
        return name.lower().replace(" ", "").replace("_", "")

    present = {norm(c): c for c in reversed(df.columns)}
    for cand in candidates:
        if norm(cand) in present:
            return present[norm(cand)]
    return None


# Letters folded to ASCII in slugs: Turkish and Latin-1 letters with their base letter;
# letters without an ASCII base and the combining dot (from lower-casing 'İ') are removed.
SLUG_FROM = "çğıöşüàáâãäåèéêëìíîïòóôõùúûýÿñßæøœ̇"
SLUG_TO = "cgiosu" "aaaaaa" "eeee" "iiii" "oooo" "uuu" "yy" "n"


def slug(c, default: str = "genel") -> Column:
    """Lower-case ASCII slug of a whole text: letters folded, other runs of characters become '-'.

    A letter without an ASCII form, as in Greek or Chinese, is told by its code: ``u3b1`` for alpha.
    """
    t = F.translate(F.lower(strip_ws(F.coalesce(col(c), F.lit("")))), SLUG_FROM, SLUG_TO)
    spelled = F.transform(F.split(t, ""), lambda letter: F.when(
        letter.rlike(r"[\p{L}\p{N}&&[^a-z0-9]]"), F.concat(F.lit("u"), F.lower(F.hex(F.ascii(letter))))).otherwise(letter))
    t = F.regexp_replace(F.regexp_replace(F.array_join(spelled, ""), "[^a-z0-9]+", "-"), "^-+|-+$", "")
    return F.when(t == "", F.lit(default)).otherwise(t)
