import math
from decimal import Decimal, localcontext
from itertools import product

import pytest

from segmentry.functions.tails import f_test_p_value, t_two_sided_p_value
from tests.support import NAN, collect_values


def t_tails(table, cases):
    df = table("t double, freedom double", cases)
    return collect_values(df.withColumn("p", t_two_sided_p_value("t", "freedom")), "p")


def finite_sum_f_tail(f, even_numerator_dof, denominator_dof):
    """Compute the F tail as a 60-digit finite sum, valid for even numerator degrees of freedom."""
    with localcontext(prec=60, Emin=-(10**15)):
        a = Decimal(denominator_dof) / 2
        x = denominator_dof / (denominator_dof + even_numerator_dof * Decimal(f))
        term = total = Decimal(1)
        for j in range(1, even_numerator_dof // 2):
            term *= (a + j - 1) / j * (1 - x)
            total += term
        return float(x**a * total)


def test_f_p_value_matches_finite_sum_across_degrees_of_freedom(table):
    ratios = [1e-9, 0.2, 0.97, 1.0, 1.02, 1.6, 3.0, 27.0, 600.0]
    cases = list(
        product(
            ratios, [2, 4, 10, 360, 20_000], [1, 2, 5, 6, 23, 24, 999, 10**6, 10**12]
        )
    )
    df = table("f double, d1 bigint, d2 bigint", cases)
    for *case, p in df.withColumn("p", f_test_p_value("f", "d1", "d2")).collect():
        assert p == pytest.approx(finite_sum_f_tail(*case), rel=1e-9, abs=1e-300), case


def test_t_p_value_matches_closed_forms(table):
    t_values = [1e-8, 0.3, -1.0, 1.7, 1.75, 2.0, -7.0, 25.0]
    cauchy = [2 / math.pi * math.atan(1 / abs(t)) for t in t_values]
    two_dof = [1 - abs(t) / math.sqrt(2 + t * t) for t in t_values]
    normal = [math.erfc(abs(t) / math.sqrt(2)) for t in t_values]
    cases = [(t, dof) for dof in (1.0, 2.0, 1e18) for t in t_values]
    assert t_tails(table, cases) == pytest.approx(
        cauchy + two_dof + normal, rel=1e-10, abs=0
    )


def test_t_p_value_handles_extreme_and_undefined_arguments(table):
    cases = [
        (0.0, 5.0),
        (50.0, 1e6),
        (1e200, 3.0),
        (None, 5.0),
        (NAN, 5.0),
        (1.0, 0.0),
        (1.0, None),
    ]
    assert t_tails(table, cases) == [1, 0, 0, None, None, None, None]
