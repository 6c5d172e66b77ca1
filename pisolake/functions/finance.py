"""Loan amortization and internal rate of return (IRR) for level cash flows."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    exp,
    expm1,
    lit,
    log,
    struct,
    try_divide,
    when,
)

_NEWTON_ITERATIONS = 20
_FINITE_DIFFERENCE_STEP = 1e-8
_TOLERANCE = 1e-12


def loan_payment(principal: Column, rate: float, periods: int) -> Column:
    """Compute the fixed loan payment at `rate` per period, or null for zero periods."""
    if rate == 0:
        return try_divide(principal, lit(periods))
    compound_factor = (1 + rate) ** periods
    return try_divide(principal * compound_factor, lit((compound_factor - 1) / rate))


def remaining_balance(
    principal: Column, payment: Column, rate: float, periods_paid: Column
) -> Column:
    """Compute the outstanding balance after `periods_paid` end-of-period payments."""
    if rate == 0:
        return principal - payment * periods_paid
    compound_factor = F.pow(lit(1 + rate), periods_paid)
    return principal * compound_factor - payment * (compound_factor - 1) / rate


def log_irr(outlay: Column, payment: Column, periods: int, resale: Column) -> Column:
    """Compute ln(1 + m), where m is the internal rate of return per period.

    The investor pays `outlay` up front, receives `payment` (possibly negative) at the end of each
    period, and `resale` with the last payment. Returns null unless both the outlay and the final
    cash flow are positive.

    The cash flows change sign once, so a single reference flow balances all the others: the outlay
    if payments are inflows, the final flow if they are outflows. Valued at the reference date, the
    log of the other flows is convex and increasing in the log rate (negated for inflows). Newton's
    method therefore converges from any initial guess without bracketing, however large or negative
    the return is.
    """
    final_flow = payment + resale
    is_inflow = payment >= 0
    reference_flow = when(is_inflow, outlay).otherwise(final_flow)
    opposite_flow = when(is_inflow, final_flow).otherwise(outlay)
    initial_state = struct(
        (F.abs(payment) / reference_flow).alias("level"),
        (opposite_flow / reference_flow).alias("far"),
        (log(reference_flow / opposite_flow) / periods).alias("guess"),
        lit(math.inf).alias("last_guess"),
    )

    def compute_residual(state: Column, guess: Column) -> Column:
        annuity_factor = try_divide(expm1(guess * (periods - 1)), -expm1(-guess))
        annuity_value = state["level"] * coalesce(annuity_factor, lit(periods - 1))
        return log(annuity_value + state["far"] * exp(guess * periods))

    def apply_newton_step(state: Column, _: Column) -> Column:
        guess = state["guess"]
        # The Newton step is residual / derivative, using a finite-difference derivative.
        ratio = try_divide(
            compute_residual(state, guess + _FINITE_DIFFERENCE_STEP),
            compute_residual(state, guess),
        )
        step = coalesce(try_divide(lit(_FINITE_DIFFERENCE_STEP), ratio - 1), lit(0.0))
        next_state = state.withField("last_guess", guess).withField(
            "guess", guess - step
        )
        return when(
            F.abs(guess - state["last_guess"]) > _TOLERANCE, next_state
        ).otherwise(state)

    root = aggregate(
        array_repeat(lit(0), _NEWTON_ITERATIONS), initial_state, apply_newton_step
    )["guess"]
    return when(
        (outlay > 0) & (final_flow > 0), root * when(is_inflow, -1).otherwise(1)
    )
