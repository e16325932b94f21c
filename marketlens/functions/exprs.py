"""Column expressions shared by the operators.

Everything here builds a ``pyspark.sql.Column`` that runs inside the JVM (no Python
UDFs), so the expressions stay inside whole-stage code generation where Spark allows
it and never ship rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date helpers -----------------------------------------------------------------


def parse_ts(col: str | Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text into a timestamp without zone; bad text gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("timestamp_ntz")


def date_id(col: str | Column) -> Column:
    """Integer yyyyMMdd of a date or timestamp column."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def date_of_id(col: str | Column) -> Column:
    """DateType from an integer yyyyMMdd."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_date((c / 10000).cast("int"), ((c / 100).cast("int") % 100), c % 100)


def whole_days(start: Column, end: Column) -> Column:
    """Whole days elapsed from ``start`` to ``end``, floored; null gives 0.

    Counts elapsed seconds rather than date boundaries, so 26 hours is one day.
    """
    secs = F.timestamp_diff("SECOND", start, end)
    return F.coalesce(F.floor(secs / F.lit(86400)).cast("long"), F.lit(0).cast("long"))


# Rounding ---------------------------------------------------------------------


def round_half_even(col: str | Column, places: int = 2) -> Column:
    """Round a double half to even on its binary value: rint(x * 10^p) / 10^p."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


MICRO = 1_000_000


def micro_units(col: str | Column) -> Column:
    """A money amount as an integer count of millionths, rint(x × 10^6).

    Sums of these are exact and independent of summation order, so a daily total
    does not change with partitioning; terms with up to six decimals stay exact.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c * F.lit(float(MICRO))).cast("long")


def money_sum(col: str | Column) -> Column:
    """Exact, order-independent sum of a money column: Σ millionths / 10^6."""
    return F.sum(micro_units(col)) / F.lit(float(MICRO))


def cents_from_micro(col: str | Column) -> Column:
    """Round an integer number of millionths to cents, half to even, as a double."""
    s = F.col(col) if isinstance(col, str) else col
    q = F.floor(s / F.lit(10000.0)).cast("long")
    r = s - q * 10000
    up = F.when(r > 5000, 1).when((r == 5000) & (q % 2 != 0), 1).otherwise(0)
    return (q + up).cast("double") / F.lit(100.0)


# Checksums --------------------------------------------------------------------


def utf8_bytes(col: str | Column) -> Column:
    """The UTF-8 bytes of a string as array<int> (0-255)."""
    c = F.col(col) if isinstance(col, str) else col
    hx = F.hex(F.encode(c, "UTF-8"))
    return F.transform(
        F.sequence(F.lit(0), (F.length(hx) / 2).cast("int") - 1),
        lambda i: F.conv(F.substring(hx, i * 2 + 1, 2), 16, 10).cast("int"),
    )


def adler32(col: str | Column) -> Column:
    """Adler-32 checksum of the UTF-8 bytes of a string, as a bigint.

    Uses the closed form a = 1 + sum(b_j), b = n + sum(b_j * (n - j + 1)), both
    modulo 65521, which equals the byte-by-byte recurrence.
    """
    c = F.col(col) if isinstance(col, str) else col
    bs = utf8_bytes(c)
    n = F.size(bs).cast("long")
    weighted = F.aggregate(
        F.transform(bs, lambda b, i: b.cast("long") * (n - i)),
        F.lit(0).cast("long"),
        lambda acc, x: acc + x,
    )
    total = F.aggregate(bs, F.lit(0).cast("long"), lambda acc, x: acc + x)
    a = (F.lit(1) + total) % 65521
    b = (n + weighted) % 65521
    return F.when(c.isNull(), None).otherwise(b * 65536 + a)


def crc32_text(col: str | Column) -> Column:
    """CRC-32 of the UTF-8 bytes of a string, as a bigint."""
    c = F.col(col) if isinstance(col, str) else col
    return F.crc32(F.encode(c, "UTF-8"))


# Repeatable random draws ----------------------------------------------------------

_TWO_52 = float(2**52)


def keyed_bits(*parts: Column | str) -> Column:
    """A 52-bit non-negative integer from md5 of the '|'-joined parts.

    Independent of partitioning and of row order, so a rerun gives the same draws.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    digest = F.md5(F.concat_ws("|", *[c.cast("string") for c in cols]))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")


def keyed_uniform(*parts: Column | str) -> Column:
    """A uniform draw in [0, 1) from the parts, see ``keyed_bits``."""
    return keyed_bits(*parts).cast("double") / F.lit(_TWO_52)


# Inverse of the standard normal distribution ------------------------------------

# Coefficients of Wichura's algorithm AS 241 (PPND16), Applied Statistics 37 (1988).
_AS241_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
            1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
            3.3430575583588128105e4, 2.5090809287301226727e3]
_AS241_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
            2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
            5.2264952788528545610e3]
_AS241_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
            3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
            2.27238449892691845833e-2, 7.74545014278341407640e-4]
_AS241_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
            1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
            1.05075007164441684324e-9]
_AS241_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
            2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
            2.71155556874348757815e-5, 2.01033439929228813265e-7]
_AS241_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
            7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
            2.04426310338993978564e-15]


def _poly(coeffs: list[float], x):
    """Horner evaluation, works for Column and for SQL text builders alike."""
    acc = coeffs[-1]
    for c in reversed(coeffs[:-1]):
        acc = acc * x + c
    return acc


def inv_norm_cdf(p: Column) -> Column:
    """Standard normal quantile of p in (0, 1), Wichura AS 241, about 1e-16 relative error."""
    q = p - F.lit(0.5)
    r_c = F.lit(0.180625) - q * q
    central = q * _poly(_AS241_A, r_c) / _poly(_AS241_B, r_c)
    tail_p = F.least(p, F.lit(1.0) - p)
    r = F.sqrt(-F.log(tail_p))
    r1 = r - F.lit(1.6)
    r2 = r - F.lit(5.0)
    mid = _poly(_AS241_C, r1) / _poly(_AS241_D, r1)
    far = _poly(_AS241_E, r2) / _poly(_AS241_F, r2)
    tail = F.when(r <= F.lit(5.0), mid).otherwise(far)
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when(F.abs(q) <= F.lit(0.425), central).otherwise(signed_tail)


def inv_norm_cdf_sql(p: str) -> str:
    """The same AS 241 formula as SQL text, for SQL statements of the results."""

    class _S:
        def __init__(self, s):
            self.s = s

        def __mul__(self, o):
            return _S(f"({self.s} * {_sq(o)})")

        def __add__(self, o):
            return _S(f"({self.s} + {_sq(o)})")

    def _sq(o):
        return o.s if isinstance(o, _S) else repr(float(o))

    def poly(coeffs, x):
        acc = _S(repr(coeffs[-1]))
        for c in reversed(coeffs[:-1]):
            acc = acc * x + c
        return acc.s

    q = f"(({p}) - 0.5)"
    rc = _S(f"(0.180625 - {q} * {q})")
    r = f"sqrt(-ln(least({p}, 1.0 - ({p}))))"
    r1 = _S(f"({r} - 1.6)")
    r2 = _S(f"({r} - 5.0)")
    central = f"({q} * {poly(_AS241_A, rc)} / {poly(_AS241_B, rc)})"
    mid = f"({poly(_AS241_C, r1)} / {poly(_AS241_D, r1)})"
    far = f"({poly(_AS241_E, r2)} / {poly(_AS241_F, r2)})"
    tail = f"(CASE WHEN {r} <= 5.0 THEN {mid} ELSE {far} END)"
    return (f"(CASE WHEN abs({q}) <= 0.425 THEN {central} "
            f"WHEN {q} < 0 THEN -{tail} ELSE {tail} END)")


# Text -------------------------------------------------------------------------

# Characters stripped from both ends of a whitespace-separated token.
TOKEN_PUNCT = ".,;:!?\"'()"


def lexicon_tokens(col: str | Column) -> Column:
    """Lower-cased tokens: split on spaces, tabs, CR and LF, ends stripped of punctuation.

    Empty pieces are dropped; a null message gives an empty array.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.split(F.lower(F.coalesce(c, F.lit(""))), r"[ \t\r\n]+")
    cls = r"[.,;:!?\"'()]"
    stripped = F.transform(pieces, lambda t: F.regexp_replace(t, f"^{cls}+|{cls}+$", ""))
    return F.filter(stripped, lambda t: F.length(t) > 0)


def word_tokens(col: str | Column) -> Column:
    """Maximal runs of two or more Unicode letters, digits or underscores."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(r"([\p{L}\p{N}_]{2,})"), 1)
