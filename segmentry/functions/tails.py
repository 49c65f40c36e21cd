"""Tail probabilities of the t and F distributions as native expressions.

Both are values of the regularised incomplete beta function I(x; a, b), evaluated with the
continued fraction of DiDonato and Morris (ACM TOMS 18, 1992). That form takes x and 1 - x
separately, so it stays accurate with trillions of degrees of freedom, where x is almost 1.

Arguments are column names or SQL expressions. A null argument, or degrees of freedom that are not
positive, give null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Smaller probabilities are close to underflow and are reported as zero.
MIN_PROBABILITY = 1e-300

_STIRLING_SHIFT = 12


def t_two_sided_p_value(t: str, freedom: str) -> Column:
    """The probability that Student's t with this many degrees of freedom is beyond ±``t``."""
    return f_test_p_value(f"pow({t}, 2)", "1", freedom)


def f_test_p_value(f: str, numerator_freedom: str, denominator_freedom: str) -> Column:
    """The probability that an F ratio with these degrees of freedom exceeds ``f``."""
    a = f"double({denominator_freedom}) / 2"
    b = f"double({numerator_freedom}) / 2"
    odds = f"try_divide(double({f}) * ({b}), {a})"
    arguments = (
        f"named_struct('a', {a}, 'b', {b}, "
        f"'x', try_divide(1, 1 + {odds}), 'y', try_divide({odds}, 1 + {odds}))"
    )
    # The fraction converges quickly below the distribution's mean; above it, use the mirror image.
    tail = f"""
        CASE WHEN _beta.a <= 0 OR _beta.b <= 0 OR _beta.x IS NULL OR isnan(_beta.x) THEN NULL
             WHEN _beta.x = 0 THEN 0D
             WHEN _beta.y <= 0 THEN 1D
             WHEN _beta.y > (_beta.b + 1) / (_beta.a + _beta.b + 2)
             THEN {_incomplete_beta_sql("_beta.a", "_beta.b", "_beta.x", "_beta.y")}
             ELSE 1 - {_incomplete_beta_sql("_beta.b", "_beta.a", "_beta.y", "_beta.x")}
        END"""
    floored = f"IF(_tail < {MIN_PROBABILITY}D, 0D, _tail)"
    return expr(_let_sql("_tail", _let_sql("_beta", arguments, tail), floored))


def _let_sql(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, which is evaluated once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _incomplete_beta_sql(a: str, b: str, x: str, y: str) -> str:
    """I(x; a, b) with y = 1 - x. The fraction is folded from its deepest term upward."""
    numerator = (
        f"({a} + _m - 1) * ({a} + {b} + _m - 1) * _m * ({b} - _m) "
        f"* pow({x} / ({a} + 2 * _m - 1), 2)"
    )
    gap = f"({a} * {y} - {b} * {x} + 1)"
    denominator = (
        f"_m + _m * ({b} - _m) * {x} / ({a} + 2 * _m - 1) "
        f"+ ({a} + _m) * ({gap} + _m * (1 + {y})) / ({a} + 2 * _m + 1)"
    )
    depth = f"200 + int(sqrt(least({a}, {b})))"
    fraction = (
        f"{a} * {gap} / ({a} + 1) + aggregate(sequence({depth}, 1, -1), 0D, "
        f"(_deeper, _m) -> {numerator} / ({denominator} + _deeper))"
    )
    log_front = (
        f"{a} * {_log_sql(x, y)} + {b} * {_log_sql(y, x)} - {_log_beta_sql(a, b)}"
    )
    return f"exp({log_front} - ln({fraction}))"


def _log_sql(x: str, complement: str) -> str:
    """ln x, taken from 1 - x where that holds more digits."""
    return f"IF({x} < 0.5D, ln({x}), log1p(-{complement}))"


def _log_beta_sql(a: str, b: str) -> str:
    """ln B(a, b), arranged so that no two large logarithms are subtracted."""
    return (
        f"(ln(2 * pi() / ({a} + {b})) / 2 "
        f"- ({a} - 0.5D) * log1p({b} / {a}) - ({b} - 0.5D) * log1p({a} / {b}) "
        f"+ {_stirling_error_sql(a)} + {_stirling_error_sql(b)} - {_stirling_error_sql(f'({a} + {b})')})"
    )


def _stirling_error_sql(z: str) -> str:
    """ln Γ(z) minus Stirling's formula. A small z is first raised with Γ(z + 1) = z Γ(z)."""
    raised = f"({z} + {_STIRLING_SHIFT})"
    steps = f"sequence(0, {_STIRLING_SHIFT - 1})"
    rising_product = f"aggregate({steps}, 1D, (_product, _i) -> _product * ({z} + _i))"
    lowered = (
        f"{_stirling_series_sql(raised)} + ({raised} - 0.5D) * ln({raised}) - ({z} - 0.5D) * ln({z}) "
        f"- {_STIRLING_SHIFT} - ln({rising_product})"
    )
    return f"IF({z} < {_STIRLING_SHIFT}, {lowered}, {_stirling_series_sql(z)})"


def _stirling_series_sql(z: str) -> str:
    return f"(pow({z}, -1) / 12 - pow({z}, -3) / 360 + pow({z}, -5) / 1260 - pow({z}, -7) / 1680)"
