"""Small builders for the DuckDB SQL that states what the reports return.

The SQL constants beside each report are independent statements of its
result, used by the tests.  DuckDB's decimal division returns doubles and
misrounds ties, so ratios are written with integer arithmetic, the same
rule as :func:`tablewash.functions.numeric.rounded_ratio`.
"""

from __future__ import annotations



def fold(expr: str) -> str:
    """Case- and accent-free form of a text expression.

    Stands in for the ICU root collation at primary strength on Latin text:
    accents are stripped after decomposition, and ``ø``, which has no
    decomposition but is a variant of ``o`` at primary strength, is mapped
    explicitly.
    """
    return f"lower(strip_accents(replace(replace({expr}, 'ø', 'o'), 'Ø', 'O')))"


def ratio(num: str, den: str, *, scale: int, factor: int = 1, precision: int = 10) -> str:
    """SQL for round-half-away-from-zero of factor*num/den; num, den integral."""
    n, d = f"CAST(({num}) AS HUGEINT)", f"CAST(({den}) AS HUGEINT)"
    q = (f"(sign({n}) * sign({d}) * ((2 * abs({n}) * {factor * 10**scale} + abs({d})) "
         f"// (2 * abs({d}))))")
    if scale == 0:
        body = f"CAST({q} AS BIGINT)"
    else:
        unit = f"CAST(0.{'0' * (scale - 1)}1 AS DECIMAL({scale + 1},{scale}))"
        body = f"CAST(CAST({q} AS DECIMAL(38,0)) * {unit} AS DECIMAL({precision},{scale}))"
    return f"(CASE WHEN {d} <> 0 THEN {body} END)"


def cents(expr: str) -> str:
    """An amount with two decimals as whole cents."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def us_date(expr: str) -> str:
    return (f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({expr}, '%m/%d/%Y') AS DATE) END)")


def iso_date(expr: str) -> str:
    return (f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END)")
