"""Column -> Column cleaners for budget and ledger cell texts.

All of them are built-in Spark expressions, so they run inside whole-stage codegen
with no Python in the data path. Each one takes and returns a Column and never
raises on bad input: unparseable text becomes NULL (or 0 where a job asks for it).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom import specs

# Every character that counts as white space for stripping: the Unicode white-space
# characters (tabs, newlines, no-break spaces, ideographic space, ...) plus the four
# information separators U+001C-U+001F, i.e. what Python's str.isspace() accepts.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())
# An ASCII decimal number: optional sign, digits with at most one point (or a point then
# digits), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# An ASCII number whose digits are all zeros, whatever its exponent (Spark's text to
# decimal cast counts '0E120' as 121 integral digits, so zero is recognised first).
ZERO_PATTERN = r"^[+-]?(0+[.]?0*|[.]0+)([eE][+-]?[0-9]+)?\z"
# Plain decimal text as an integer column accepts it: optional '-', no exponent.
INTEGER_TEXT_PATTERN = r"^-?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim, no regex)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def _blank_to_null(stripped: Column) -> Column:
    return F.when((stripped != "") & (F.lower(stripped) != "nan"), stripped)


def clean_code(c: Column | str) -> Column:
    """Strip; blank or any-case 'nan' becomes NULL. Never cut, so leading zeros stay."""
    return _blank_to_null(strip(c))


def clean_text(c: Column | str, max_len: int | None) -> Column:
    """clean_code, then keep the first ``max_len`` characters (code points)."""
    cleaned = clean_code(c)
    return cleaned if max_len is None else F.substring(cleaned, 1, max_len)


def is_number_text(c: Column | str) -> Column:
    """True when the text is an ASCII number (see NUMBER_PATTERN)."""
    return _col(c).rlike(NUMBER_PATTERN)


def parse_decimal(c: Column | str) -> Column:
    """Stripped ASCII number -> double; anything else (commas, 'inf', '1d') -> NULL."""
    s = strip(c)
    return F.when(is_number_text(s), s.try_cast("double"))


def coerce_plan(c: Column | str) -> Column:
    """parse_decimal, with 0 for anything unparseable; never NULL."""
    return F.coalesce(parse_decimal(c), F.lit(0.0))


def parse_int(c: Column | str) -> Column:
    """Plain decimal text -> bigint truncated toward zero, exactly (no float rounding).

    '12.7' -> 12, '-12.7' -> -12, '.5' -> 0; signs other than '-', exponents and
    separators give NULL, as does a value beyond bigint.
    """
    s = strip(c)
    whole = F.regexp_extract(s, r"^-?[0-9]*", 0)
    whole = F.when(whole.isin("", "-"), F.lit("0")).otherwise(whole)
    return F.when(s.rlike(INTEGER_TEXT_PATTERN), whole.try_cast("bigint"))


def month_to_date(c: Column | str, year: int = specs.BUDGET_YEAR) -> Column:
    """Month number 1-12 or any text naming a month -> first day of that month in ``year``.

    A number wins; otherwise the first of jan..dec (calendar order) found in the
    lower-cased text decides, so 'Summary' is March and 'Dec-Jan' is January.
    """
    s = clean_code(c)
    months = F.array(F.lit(None).cast("int"), *[F.lit(m) for m in range(1, 13)])
    by_number = F.get(months, F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int")))
    lowered = F.lower(s)
    # A CASE chain in calendar order (compiled code; a lambda over the names would be
    # evaluated row by row outside code generation).
    by_name = reduce(
        lambda acc, item: acc.when(lowered.contains(item[1]), F.lit(item[0])),
        list(enumerate(specs.MONTH_ABBREVIATIONS, start=1))[1:],
        F.when(lowered.contains(specs.MONTH_ABBREVIATIONS[0]), F.lit(1)),
    )
    return F.make_date(F.lit(year), F.coalesce(by_number, by_name), F.lit(1))


def nan_to_null(c: Column | str) -> Column:
    """NaN -> NULL on a double column; infinities and other values unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def metric(plan: Column | str, name: str) -> Column:
    """One derived plan metric, evaluated left to right as plan * rate [/ divisor]."""
    rate, divisor = specs.METRIC_RATES[name]
    value = _col(plan) * F.lit(rate)
    return value / F.lit(divisor) if divisor is not None else value


# ---------------------------------------------------------------------------
# Ledger amounts
# ---------------------------------------------------------------------------

def amount_text(c: Column | str) -> Column:
    """Amount text with every comma removed and surrounding white space stripped."""
    return strip(F.translate(_col(c), ",", ""))


def amount_from_text(c: Column | str, text: Column | str) -> Column:
    """amount_value, given the raw column and its prepared amount_text."""
    t = _col(text)
    zero = F.lit(0).cast("decimal(38,2)")
    # Only a number that the cast refuses is looked at again: it may be a zero.
    return (F.when(_col(c).isNull() | (t == ""), zero)
            .when(is_number_text(t), F.coalesce(t.try_cast("decimal(38,2)"), F.when(t.rlike(ZERO_PATTERN), zero)))
            .otherwise(zero))


def overflow_from_text(text: Column | str) -> Column:
    """amount_overflows, given the prepared amount_text."""
    t = _col(text)
    return F.coalesce(is_number_text(t) & ~t.rlike(ZERO_PATTERN)
                      & t.try_cast("decimal(18,2)").isNull(), F.lit(False))


def amount_value(c: Column | str) -> Column:
    """Exact money value: blank or NULL -> 0, non-number -> 0, number rounded half away
    from zero to 2 decimals; NULL only when it exceeds decimal(38,2)."""
    return amount_from_text(c, amount_text(c))


def amount_overflows(c: Column | str) -> Column:
    """True when the amount is a number that the stored decimal(18,2) cannot hold."""
    return overflow_from_text(amount_text(c))


def amount_stored(c: Column | str) -> Column:
    """Value as the ledger stores it: decimal(18,2), NULL when zero or not fitting."""
    v = amount_value(c).try_cast("decimal(18,2)")
    return F.when(v != 0, v)


# ---------------------------------------------------------------------------
# Ledger codes, periods and dates
# ---------------------------------------------------------------------------

def repair_code_once(c: Column | str) -> Column:
    """Undo spreadsheet damage to a code: expand scientific notation, drop one '.0'.

    Only ASCII numbers written with 'e+' or 'e-' are expanded: whole values to their
    integer digits, fractions of magnitude >= 1e-4 to plain digits without trailing
    zeros; smaller fractions stay as written, as do exponents of more than four digits.
    The point is moved within the text, so no digit is lost, however long the number. No
    stripping.
    """
    c = _col(c)
    parts = r"^[+-]?([0-9]*)[.]?([0-9]*)[eE]([+-][0-9]+)\z"
    whole, fraction, exponent = (F.regexp_extract(c, parts, k) for k in (1, 2, 3))
    point = F.length(whole) + exponent.try_cast("int")  # digits before it; may be negative
    digits = F.concat(whole, fraction)
    padded = F.concat(F.repeat(F.lit("0"), F.greatest(-point, F.lit(0)) + 1), digits,
                      F.repeat(F.lit("0"), F.greatest(point - F.length(digits), F.lit(0))))
    # One zero more stands before the digits; then the zeros that say nothing go.
    plain = F.regexp_replace(padded, F.concat(F.lit("^([0-9]{"), F.greatest(point, F.lit(0)) + 1, F.lit("})")), F.lit("$1."))
    plain = F.rtrim(F.rtrim(F.regexp_replace(plain, "^0+(?=[0-9])", ""), F.lit("0")), F.lit("."))
    expanded = F.when(~plain.startswith("0.0000"), F.concat(F.when(c.startswith("-"), "-").otherwise(""), plain))
    repaired = (F.when(~F.coalesce(c.rlike("[eE][+-]"), F.lit(False)) | ~is_number_text(c), c)
                .when(c.rlike(ZERO_PATTERN), "0")
                .when(c.rlike(r"[eE][+-]0*[0-9]{1,4}\z"), F.coalesce(expanded, c)).otherwise(c))
    # Drop one trailing '.0'; '\z' anchors at the very end even if the text ends in a newline.
    return F.regexp_replace(repaired, r"\.0\z", "")


def repair_code(c: Column | str, times: int = 2) -> Column:
    """repair_code_once applied ``times`` times (the ledger load applies it twice).

    Few codes hold an exponent. The long expression for them stands in a lambda, outside the
    code generated for a row, which the JVM compiles only while it is short.
    """
    c = _col(c)
    expanded = F.array(c)
    for _ in range(times):
        expanded = F.transform(expanded, repair_code_once)
    return (F.when(c.rlike("[eE][+-]"), F.get(expanded, F.lit(0)))
            .when(c.endswith(".0"), F.regexp_replace(c, rf"(\.0){{1,{times}}}\z", "")).otherwise(c))


def split_period(c: Column | str) -> Column:
    """'Apr-25' -> struct(period_year '2025', period_month 'April', period_sort '202504').

    Text that is not exactly two parts around one '-' gives three NULLs. The month
    part is matched case-sensitively; a miss gives an empty name and number.
    """
    c = _col(c)
    parts = F.split(c, "-", -1)
    ok = c.isNotNull() & (F.size(parts) == 2)
    year = F.concat(F.lit("20"), F.get(parts, 1))
    abbrev = F.get(parts, 0)
    names = F.create_map(*[x for k, (n, _) in specs.PERIOD_MONTHS.items() for x in (F.lit(k), F.lit(n))])
    numbers = F.create_map(*[x for k, (_, m) in specs.PERIOD_MONTHS.items() for x in (F.lit(k), F.lit(m))])
    name = F.coalesce(F.try_element_at(names, abbrev), F.lit(""))
    number = F.coalesce(F.try_element_at(numbers, abbrev), F.lit(""))
    return F.struct(
        F.when(ok, year).alias("period_year"),
        F.when(ok, name).alias("period_month"),
        F.when(ok, F.concat(year, number)).alias("period_sort"),
    )


# The exact text shape each default ledger date format accepts (day and month take one or
# two digits, years four, or two for 'yy', times two digits per field). The shapes
# exclude each other, so a text is read by the one format whose shape it has.
LEDGER_DATE_SHAPES = (
    ("yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
    ("yyyy-M-d HH:mm:ss", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"),
    ("d-MMM-yy", r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}$"),
    ("d-MMM-yyyy", r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$"),
    ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
)


def parse_date(c: Column | str, formats: tuple[str, ...] = specs.LEDGER_DATE_FORMATS) -> Column:
    """Stripped text -> timestamp_ntz using the first format that parses; else NULL.

    Month abbreviations match in any case and impossible dates fail.
    With the default formats a text of a known shape (see LEDGER_DATE_SHAPES) is put in
    the order year, month, day and cast, which takes a fraction of the time of a parse by
    format and does not depend on the session's time zone; other formats are tried in order.
    """
    s = strip(c)
    if tuple(formats) != tuple(f for f, _ in LEDGER_DATE_SHAPES):
        return F.coalesce(*[F.try_to_timestamp(s, F.lit(f)) for f in formats]).cast("timestamp_ntz")
    first, second, third = (F.get(F.split(s, "[-/]"), k) for k in (0, 1, 2))
    # An unknown month gives 0, which no date has.
    month = F.array_position(F.array(*[F.lit(m) for m in specs.MONTH_ABBREVIATIONS]), F.lower(second)).cast("string")
    ordered = {
        "yyyy-M-d": s,
        "yyyy-M-d HH:mm:ss": s,
        "d-MMM-yy": F.concat(F.lit("20"), F.concat_ws("-", third, month, first)),
        "d-MMM-yyyy": F.concat_ws("-", third, month, first),
        "M/d/yyyy": F.concat_ws("-", third, first, second),
    }
    return F.coalesce(*[F.when(s.rlike(shape), ordered[fmt]) for fmt, shape in LEDGER_DATE_SHAPES]).try_cast("timestamp_ntz")


def safe_name(c: Column | str) -> Column:
    """Replace '/', backslash and ':' with '_' so a label can name a file."""
    return F.translate(_col(c), "/\\:", "___")


def na_tokens_to_null(cells: Column | str, tokens: tuple[str, ...] = specs.NA_TOKENS) -> Column:
    """Turn every array element equal to a missing-value token into NULL."""
    token_array = F.array(*[F.lit(t) for t in tokens])
    return F.transform(_col(cells), lambda x: F.when(~F.array_contains(token_array, x), x))
