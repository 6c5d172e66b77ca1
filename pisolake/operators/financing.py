"""Per-home mortgage analysis: maximum offer price, amortization, IRR and break-even interest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expm1,
    greatest,
    lit,
    sequence,
    try_add,
    try_divide,
    try_subtract,
    when,
)

from pisolake.functions.finance import log_irr, remaining_balance
from pisolake.functions.numbers import truncate_to_bigint
from pisolake.operators.scoring import DEFAULT_ASSUMPTIONS, Assumptions, filter_scorable


def compute_max_offer_price(
    homes: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compute the maximum price with non-negative monthly cash flow for homes with an `alquiler`.

    Solves the cash flow equation for the loan, then the loan for the price. Each estimate and its
    adjacent values are checked against the scoring formulas, so the result is exact to the euro.
    """
    rent = col("alquiler")
    max_loan = col("max_loan")
    payment_per_euro = assumptions.payment(lit(1))
    loan_estimate = try_divide(rent - assumptions.yearly_costs / 12, payment_per_euro)
    price_estimate = try_divide(max_loan + 1.0, lit(assumptions.financiado / 100))
    affordable_loans = [
        when(
            (loan >= 0) & (assumptions.cash_flow(rent, assumptions.payment(loan)) >= 0),
            loan,
        )
        for loan in _with_adjacent_values("estimate")
    ]
    affordable_prices = [
        when(assumptions.loan(price) <= max_loan, price)
        for price in _with_adjacent_values("estimate")
    ]
    return (
        homes.filter(rent.isNotNull())
        .withColumn("estimate", truncate_to_bigint(loan_estimate))
        .withColumn("max_loan", greatest(*affordable_loans))
        .withColumn("estimate", truncate_to_bigint(price_estimate))
        .select(
            "p_id",
            "precio",
            "alquiler",
            greatest(*affordable_prices).alias("max_price"),
        )
        .withColumn("headroom", try_subtract("max_price", "precio"))
    )


def build_amortization_schedule(
    homes: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Return the interest, principal and remaining balance for each year of each home's loan."""
    loan = col("hipoteca")
    payment = col("cuota")
    year = col("loan_year")

    def balance_after(years: Column) -> Column:
        balance = remaining_balance(loan, payment, assumptions.monthly_rate, years * 12)
        return when(years < assumptions.plazo, balance).otherwise(0.0)

    principal = balance_after(year - 1) - balance_after(year)
    return (
        homes.select("p_id", assumptions.loan(col("precio")).alias("hipoteca"))
        .filter((loan > 0) & lit(assumptions.plazo > 0))
        .withColumn("cuota", assumptions.payment(loan))
        .withColumn("loan_year", explode(sequence(lit(1), lit(assumptions.plazo))))
        .select(
            "p_id",
            "loan_year",
            "hipoteca",
            (payment * 12 - principal).alias("interest"),
            principal.alias("principal"),
            balance_after(year).alias("balance"),
        )
    )


def compute_investment_irr(
    scored: DataFrame,
    years_held: int = 10,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute the annual IRR of buying a home, letting it and selling it at the purchase price."""
    if not 0 < years_held <= assumptions.plazo:
        raise ValueError(
            "The home must be sold after a year or more, within the loan's term."
        )
    months = years_held * 12
    rate = assumptions.monthly_rate
    balance = remaining_balance(col("hipoteca"), col("cuota"), rate, lit(months))
    monthly_log_rate = log_irr(col("a_aportar"), col("c_flow"), months, col("equity"))
    return (
        filter_scorable(scored)
        .filter(col("precio") > 0)
        .select(
            "p_id", "a_aportar", "c_flow", (col("precio") - balance).alias("equity")
        )
        .withColumn("irr", expm1(monthly_log_rate * 12))
    )


def compute_break_even_interest(
    scored: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compute the annual interest rate, in percent, at which the payment equals rent net of costs.

    The rate is null if cash flow is not positive even with an interest-free loan.
    """
    rent = col("alquiler").cast("double")
    loan = col("hipoteca")
    total_net_rent = (
        rent * assumptions.months - assumptions.yearly_costs * assumptions.plazo
    )
    monthly_log_rate = log_irr(
        loan, rent - assumptions.yearly_costs / 12, assumptions.months, lit(0.0)
    )
    annual_rate_pct = when(total_net_rent > loan, expm1(monthly_log_rate) * 12 * 100)
    financed_homes = filter_scorable(scored).filter(loan > 0)
    return financed_homes.select(
        "p_id", "alquiler", "hipoteca", annual_rate_pct.alias("break_even_pct")
    )


def _with_adjacent_values(column: str) -> list[Column]:
    return [try_add(column, lit(offset)) for offset in (-1, 0, 1)]
