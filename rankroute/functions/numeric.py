"""SQL expressions for arithmetic on distances and ranks."""


def checked_sum(left: str, right: str) -> str:
    """Return SQL for ``left + right`` that raises on 64-bit overflow, regardless of ANSI mode."""
    return (
        f"CASE WHEN {left} IS NOT NULL AND {right} IS NOT NULL THEN coalesce("
        f"try_add({left}, {right}), raise_error('a path weight overflows 64 bits')) END"
    )


def rounded_sort_key(value: str, digits: int = 9) -> str:
    """Return a bigint sort key for non-negative ``value`` rounded to ``digits`` significant digits.

    Floating-point sums depend on summation order, so ranks are rounded before comparison. The
    key is the ordinal of the rounded value: a fixed offset per power of ten, plus the mantissa.
    """
    exponent = f"floor(log10({value}))"
    mantissa = f"bigint(round({value} / pow(10, {exponent}) * 1e{digits - 1}))"
    values_per_exponent = 9 * 10 ** (digits - 1)
    return (
        f"if({value} > 0, ({exponent} + 400) * {values_per_exponent} + {mantissa}, 0)"
    )
