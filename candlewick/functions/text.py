"""Fixed-width text, printf style, computed on the JVM.

``with_fixed(df, {name: (x, width, decimals)})`` prints like C's ``%<width>.<decimals>f``: the
double's exact binary value is rounded to ``decimals`` places (an exact tie
goes to the even digit), right-aligned in ``width`` characters and never
truncated. Java's formatter rounds the shortest decimal form half-up
instead, which differs on values such as 1.0005, so the rounding is done
here: x * 10^decimals is formed exactly as a double product plus its
rounding error (Dekker's error-free product, plain IEEE double arithmetic),
and the error decides the values that sit within an ulp of a tie.
NULL prints ``null``; NaN and infinities print ``nan``, ``inf``, ``-inf``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Beyond this magnitude the rounded value no longer fits a BIGINT at four
# decimals. The whole part and the fraction, a few binary digits, are then
# rounded apart.
_EXACT_LIMIT = 1e14
# From here on the whole part does not fit a BIGINT either; such numbers are
# whole and print through format_string.
_LONG_LIMIT = 2.0 ** 63
# Veltkamp splitting constant for doubles: 2^27 + 1.
_SPLITTER = 134217729.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_left(text: Column, width: int) -> Column:
    """Right-align ``text`` in ``width`` characters; longer text is kept whole."""
    return F.when(F.length(text) >= F.lit(width), text).otherwise(F.lpad(text, width, " "))


def _split(value: float) -> tuple[float, float]:
    c = _SPLITTER * value
    high = c - (c - value)
    return high, value - high


def with_fixed(df: DataFrame, specs: dict[str, tuple[str | Column, int, int]]) -> DataFrame:
    """Add one string column per ``name: (value, width, decimals)``, like C's
    ``%<width>.<decimals>f`` of the value.

    The arithmetic runs in a few shared projections, one per step, so every
    intermediate value is computed once per row and the plan stays small
    (one expression tree with the reused values inlined would be large and
    slow to optimise); all steps stay in one whole-stage-codegen stage.

    With p = fl(ax * 10^d) and err = ax * 10^d - p (exact, from the split
    halves of ax and 10^d), the fraction f = p - floor(p) lies on p's ulp
    grid and |err| < ulp(p)/2, so the sign of (f - 1/2) + err equals the
    sign of f - 1/2 unless that is zero, when err (or, for an exact tie, the
    parity) decides. From 2^52 on p is whole and err may exceed one unit, so
    err itself is rounded.
    """
    keep = list(df.columns)
    names = list(specs)
    tmp = {n: {k: f"_fx_{i}_{k}" for k in ("v", "ax", "c", "hi", "lo", "p", "err", "w", "u")}
           for i, n in enumerate(names)}

    def step(frame: DataFrame, make) -> DataFrame:
        added = [expr.alias(alias) for n in names for alias, expr in make(n, tmp[n])]
        return frame.select("*", *added)

    out = step(df, lambda n, t: [(t["v"], _col(specs[n][0]).cast("double"))])
    out = step(out, lambda n, t: [
        (t["ax"], F.when(F.abs(F.col(t["v"])) < F.lit(_EXACT_LIMIT), F.abs(F.col(t["v"]))).otherwise(F.lit(0.0)))])
    out = step(out, lambda n, t: [(t["c"], F.lit(_SPLITTER) * F.col(t["ax"])),
                                  (t["p"], F.col(t["ax"]) * F.lit(float(10 ** specs[n][2])))])
    out = step(out, lambda n, t: [(t["hi"], F.col(t["c"]) - (F.col(t["c"]) - F.col(t["ax"]))),
                                  (t["w"], F.floor(F.col(t["p"])))])
    out = step(out, lambda n, t: [(t["lo"], F.col(t["ax"]) - F.col(t["hi"]))])

    def error(n, t):
        b_hi, b_lo = _split(float(10 ** specs[n][2]))
        hi, lo, p = F.col(t["hi"]), F.col(t["lo"]), F.col(t["p"])
        return [(t["err"], (((hi * F.lit(b_hi) - p) + hi * F.lit(b_lo)) + lo * F.lit(b_hi)) + lo * F.lit(b_lo))]

    out = step(out, error)

    def units(n, t):
        p, w, err = F.col(t["p"]), F.col(t["w"]), F.col(t["err"])
        gap = (p - w) - F.lit(0.5)
        up = (gap > 0) | ((gap == 0) & ((err > 0) | ((err == 0) & (F.pmod(w, F.lit(2)) == 1))))
        small = w + F.when(up, F.lit(1)).otherwise(F.lit(0))
        err_whole = F.floor(err)
        base = w + err_whole
        frac = err - err_whole
        large_up = (frac > 0.5) | ((frac == 0.5) & (F.pmod(base, F.lit(2)) == 1))
        large = base + F.when(large_up, F.lit(1)).otherwise(F.lit(0))
        return [(t["u"], F.when(p >= F.lit(float(2 ** 52)), large).otherwise(small).cast("long"))]

    out = step(out, units)

    def render(n, t):
        _, width, decimals = specs[n]
        v, u = F.col(t["v"]), F.col(t["u"])
        ax = F.abs(v)
        if decimals:
            base = 10 ** decimals
            # Decimal division by a power of ten is exact, unlike a double one.
            whole = F.floor(u.cast("decimal(20,0)") / F.lit(base).cast("decimal(20,0)")).cast("long")
            body = F.concat(whole.cast("string"), F.lit("."),
                            F.lpad(F.pmod(u, F.lit(base)).cast("string"), decimals, "0"))
        else:
            body = u.cast("string")
        large = F.rint(ax).cast("long").cast("string")
        large_whole = ax.cast("long")
        large_part = F.rint((ax - large_whole.cast("double")) * F.lit(float(10 ** decimals))).cast("long")
        if decimals:
            carried = large_whole + F.when(large_part == 10 ** decimals, 1).otherwise(0)
            large = F.concat(carried.cast("string"), F.lit("."),
                             F.lpad(F.pmod(large_part, F.lit(10 ** decimals)).cast("string"), decimals, "0"))
        sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
        digits = (F.when(v.isNull(), F.lit("null"))
                  .when(F.isnan(v), F.lit("nan"))
                  .when(v == F.lit(float("inf")), F.lit("inf"))
                  .when(v == F.lit(float("-inf")), F.lit("-inf"))
                  .when(ax >= F.lit(_LONG_LIMIT), F.format_string(f"%.{decimals}f", v))
                  .when(ax >= F.lit(_EXACT_LIMIT), F.concat(sign, large))
                  .otherwise(F.concat(sign, body)))
        return [(n, pad_left(digits, width))]

    out = step(out, render)
    return out.select(*keep, *names)


def text(s: str | Column, width: int) -> Column:
    """``s`` printed like ``%<width>s``; NULL prints ``null``."""
    return pad_left(F.coalesce(_col(s).cast("string"), F.lit("null")), width)


def fence(body: Column, markdown: Column | bool = True) -> Column:
    """Wrap text in a Markdown code fence: three backticks and a space each side."""
    flag = F.lit(markdown) if isinstance(markdown, bool) else markdown
    return F.when(flag, F.concat(F.lit("``` "), body, F.lit(" ```"))).otherwise(body)
