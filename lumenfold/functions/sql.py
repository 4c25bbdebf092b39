"""Helpers that build SQL expression strings.

Operators that add hundreds of columns pass them to Spark as strings in a single call, which is much
faster than building each one from ``Column`` objects.
"""

from __future__ import annotations


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Return an exact double literal for ``value``, which may be infinite."""
    return f"double('{float(value)!r}')"


def finite_or_null(value: str) -> str:
    """Return ``value``, or null if it is NaN or infinite. Spark orders NaN above infinity."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def clamp(value: str, low: str | float, high: str | float) -> str:
    """Clamp ``value`` to the range ``[low, high]``."""
    return f"least(greatest({value}, {low}), {high})"


def without_whole_stage_codegen(value: str) -> str:
    """Wrap ``value`` so that its operator is excluded from whole-stage code generation.

    Whole-stage codegen puts all columns of a wide operator into one method, which can grow too large
    for the JVM to optimize. Without it, Spark compiles the operator into many small methods.
    """
    return f"transform(array({value}), v -> v)[0]"


def sample_variance(value: str) -> str:
    """Return a sample variance aggregate: null for a single value, exactly 0 for constant values."""
    return (
        f"if(count({value}) > 1 AND min({value}) = max({value}), 0D, var_samp({value}))"
    )


def correlation(left: str, right: str) -> str:
    """Return a Pearson correlation aggregate over non-null pairs: null if either input is constant.

    On constant input, the built-in ``corr`` fails in ANSI mode or returns floating-point noise.
    """
    x = f"if({right} IS NULL, NULL, {left})"
    y = f"if({left} IS NULL, NULL, {right})"
    ratio = f"try_divide(covar_pop({left}, {right}), stddev_pop({x}) * stddev_pop({y}))"
    is_defined = f"min({x}) < max({x}) AND min({y}) < max({y}) AND abs({ratio}) < 2"
    return f"if({is_defined}, {clamp(ratio, -1, 1)}, NULL)"
