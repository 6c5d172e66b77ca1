"""Score homes as buy-to-let investments.

Amounts are doubles, truncated to whole euros at fixed steps, so the order of floating-point
operations matters: 45 square metres at 11.2 EUR each gives a rent of 503 EUR, not 504. A null input
or a zero divisor produces nulls only in the values that depend on it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    rint,
    try_add,
    try_divide,
    try_subtract,
    when,
)

from pisolake.functions.finance import loan_payment
from pisolake.functions.numbers import percent_half_even, truncate_to_bigint
from pisolake.functions.towns import town_key
from pisolake.sources.tables import CALCULATOR_INPUTS

ONE_OFF_COSTS = ("reforma", "notaria", "registro", "agencia", "tasacion")
YEARLY_COSTS = ("ibi", "basuras", "comunidad", "seguros")
RETURN_COLUMNS = ("r_bruta", "r_neta", "c_oncash", "roce")


@dataclass(frozen=True)
class Assumptions:
    """Purchase, financing and operating cost assumptions. Fields match the `scenarios` table."""

    itp: float = 10  # transfer tax, in percent of the price
    reforma: int = 6000  # renovation
    notaria: int = 1000  # notary
    registro: int = 0  # land registry
    agencia: int = 0  # agency
    tasacion: int = 200  # appraisal
    ibi: int = 450  # property tax per year
    basuras: int = 0  # waste collection per year
    comunidad: int = 400  # building fees per year
    seguros: int = 400  # insurance per year
    financiado: float = 80  # loan, in percent of the price
    plazo: int = 30  # term, in years
    intereses_anuales: float = 2.5  # interest, in percent per year

    @property
    def one_off_costs(self) -> int:
        return sum(getattr(self, name) for name in ONE_OFF_COSTS)

    @property
    def yearly_costs(self) -> int:
        return sum(getattr(self, name) for name in YEARLY_COSTS)

    @property
    def months(self) -> int:
        return self.plazo * 12

    @property
    def monthly_rate(self) -> float:
        return self.intereses_anuales / 100 / 12

    def loan(self, price: Column) -> Column:
        return truncate_to_bigint(price * (self.financiado / 100))

    def payment(self, loan: Column) -> Column:
        return loan_payment(loan, self.monthly_rate, self.months)

    def cash_flow(self, rent: Column, payment: Column) -> Column:
        return rent - payment - self.yearly_costs / 12


DEFAULT_ASSUMPTIONS = Assumptions()


def add_town_keys(homes: DataFrame) -> DataFrame:
    """Add `town_key`, derived from `poblacion`."""
    return homes.withColumn("town_key", town_key(col("poblacion")))


def estimate_rents(homes: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `town_key`, the town's `rent_m2` and the estimated monthly rent (`alquiler`).

    No join hint is used: Spark broadcasts `rates` if its files are below the broadcast threshold.
    """
    joined = add_town_keys(homes).join(rates, "town_key", "left")
    return joined.withColumn(
        "alquiler", truncate_to_bigint(col("metros") * col("rent_m2"))
    )


def add_costs(
    homes: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Add transfer tax `itp`, acquisition cost `total_compra` and yearly costs `total_gastos`."""
    taxed = homes.withColumn(
        "itp", truncate_to_bigint(col("precio") * (assumptions.itp / 100))
    )
    return taxed.withColumns(
        {
            "total_compra": try_add(
                "precio", try_add("itp", lit(assumptions.one_off_costs))
            ),
            "total_gastos": lit(assumptions.yearly_costs).cast("bigint"),
        }
    )


def add_financing(
    homes: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Add the loan amount (`hipoteca`) and the buyer's cash contribution (`a_aportar`)."""
    financed = homes.withColumn("hipoteca", assumptions.loan(col("precio")))
    return financed.withColumn("a_aportar", try_subtract("total_compra", "hipoteca"))


def add_mortgage(
    homes: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Add the monthly payment (`cuota`) and its interest and principal averaged over the term."""
    payment = col("cuota")
    loan = col("hipoteca")
    months = lit(assumptions.months)
    return (
        homes.withColumn("cuota", assumptions.payment(loan))
        .withColumn("cuota_intereses", try_divide(payment * months - loan, months))
        .withColumn("cuota_amortizacion", payment - col("cuota_intereses"))
    )


def add_yields(homes: DataFrame) -> DataFrame:
    """Add gross (`r_bruta`) and net (`r_neta`) yield as fractions of the acquisition cost."""
    gross_income = col("alquiler") * 12.0
    net_income = gross_income - col("total_gastos") - col("cuota_intereses") * 12.0
    return homes.withColumns(
        {
            "r_bruta": try_divide(gross_income, "total_compra"),
            "r_neta": try_divide(net_income, "total_compra"),
        }
    )


def add_cash_returns(homes: DataFrame, cash_flow: Column) -> DataFrame:
    """Add monthly cash flow (`c_flow`) and annual returns as fractions of the cash invested.

    `c_oncash` includes only cash flow, while `roce` also includes principal repayments.
    """
    gain = col("c_flow").cast("double") + col("cuota_amortizacion")
    return homes.withColumn("c_flow", cash_flow).withColumns(
        {
            "c_oncash": try_divide(col("c_flow") * 12.0, "a_aportar"),
            "roce": try_divide(gain * 12.0, "a_aportar"),
        }
    )


def score_homes(
    homes: DataFrame, rates: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compute all investment metrics from `precio`, `metros` and `poblacion`.

    No rows are dropped; `score_status` identifies the first missing input, or is `ok`.
    """
    status = (
        when(isnull("precio"), "no_price")
        .when(isnull("metros"), "no_area")
        .when(isnull("rent_m2"), "no_rate")
        .otherwise("ok")
    )
    return (
        estimate_rents(homes, rates)
        .transform(add_costs, assumptions)
        .transform(add_financing, assumptions)
        .transform(add_mortgage, assumptions)
        .transform(add_yields)
        .transform(
            add_cash_returns, assumptions.cash_flow(col("alquiler"), col("cuota"))
        )
        .withColumn("score_status", status)
    )


def filter_scorable(scored: DataFrame) -> DataFrame:
    """Filter to homes with status `ok`, using predicates that can be pushed down to the scan."""
    return scored.filter(
        isnotnull("precio") & isnotnull("metros") & isnotnull("rent_m2")
    )


def build_investment_report(
    scored: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Build one report row per scorable home, in whole euros and one-decimal percentages."""
    # Recompute the principal: payment minus interest can fall just below an integer due to
    # floating-point error, and truncation would then lose a euro.
    principal = try_divide("hipoteca", lit(assumptions.months))
    return filter_scorable(scored).select(
        "p_id",
        "nombre",
        "url",
        "alquiler",
        "hipoteca",
        "a_aportar",
        lit(round(float(assumptions.intereses_anuales), 1)).alias("interest_pct"),
        truncate_to_bigint(col("cuota")).alias("cuota"),
        truncate_to_bigint(col("cuota_intereses")).alias("cuota_intereses"),
        truncate_to_bigint(principal).alias("cuota_amortizacion"),
        truncate_to_bigint(rint("c_flow")).alias("c_flow"),
        *(percent_half_even(col(name)).alias(f"{name}_pct") for name in RETURN_COLUMNS),
    )


def build_calculator_inputs(
    listings: DataFrame,
    rates: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Build the spreadsheet inputs needed to reproduce each scorable home's analysis.

    Percentages are expressed as fractions.
    """
    integers = {
        name: getattr(assumptions, name)
        for name in (*ONE_OFF_COSTS, *YEARLY_COSTS, "plazo")
    }
    inputs = {
        "p_compra": col("precio").cast("bigint"),
        **{name: lit(value).cast("bigint") for name, value in integers.items()},
        "otros_gastos": lit(0).cast("bigint"),
        "financiado": lit(assumptions.financiado / 100),
        "intereses_anuales": lit(assumptions.intereses_anuales / 100),
    }
    return (
        estimate_rents(listings, rates)
        .filter(isnotnull("precio") & isnotnull("alquiler"))
        .transform(add_costs, assumptions)
        .withColumns(inputs)
        .select(CALCULATOR_INPUTS.columns)
    )
