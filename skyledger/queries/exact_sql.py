"""DuckDB rounding expressions that use integer arithmetic to avoid floating-point error on ties."""


def hundredths(column: str) -> str:
    return f"CAST(round(CAST({column} AS DOUBLE) * 100) AS HUGEINT)"


def divide_half_up(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL that rounds a quotient half away from zero, then divides it by `10**scale`."""
    n, d = f"({numerator})", f"({denominator})"
    return (
        f"CAST(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})) AS DOUBLE) / {10**scale}"
    )


def divide_half_even(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL that rounds a quotient half to even, then divides it by `10**scale`."""
    n, d = f"({numerator})", f"({denominator})"
    quotient = f"(abs({n}) // {d})"
    carry = f"CAST(2 * (abs({n}) % {d}) + {quotient} % 2 > {d} AS INTEGER)"
    return f"CAST(sign({n}) * ({quotient} + {carry}) AS DOUBLE) / {10**scale}"


def mean_half_up(column: str, scale: int) -> str:
    denominator = f"nullif(count({column}), 0) * {10 ** (2 - scale)}"
    return divide_half_up(f"sum({hundredths(column)})", denominator, scale)


def mean_half_even(column: str) -> str:
    return divide_half_even(
        f"sum({hundredths(column)})", f"nullif(count({column}), 0)", 2
    )


def bucket_index(column: str, *edges: int) -> str:
    return " + ".join(f"CAST({column} >= {edge} AS INTEGER)" for edge in edges)
