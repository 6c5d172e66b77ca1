"""What-if analysis: score every home under each scenario's assumption overrides."""

import math
from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    try_add,
    try_divide,
    try_subtract,
    when,
    xxhash64,
)

from pisolake.functions.numbers import percent_half_away, truncate_to_bigint
from pisolake.operators.scoring import (
    DEFAULT_ASSUMPTIONS,
    ONE_OFF_COSTS,
    RETURN_COLUMNS,
    YEARLY_COSTS,
    Assumptions,
    add_cash_returns,
    add_yields,
    estimate_rents,
)
from pisolake.scaling.quantiles import compute_medians
from pisolake.sources.tables import SCENARIO_INPUTS

# Tasks receive the scenarios in blocks of about this size, and the homes are scanned once per block.
SCENARIOS_PER_BLOCK = 5_000

_AMOUNT_COLUMNS = (
    "p_compra",
    "alquiler",
    "total_compra",
    "total_gastos",
    "hipoteca",
    "a_aportar",
    "cuota",
    "cuota_intereses",
    "cuota_amortizacion",
    "c_flow",
)


def score_scenarios(
    listings: DataFrame,
    rates: DataFrame,
    scenarios: DataFrame,
    defaults: Assumptions = DEFAULT_ASSUMPTIONS,
    passthrough_cols: Sequence[str] = ("p_id", "town_key", "scenario_id"),
) -> DataFrame:
    """Score each listing under each scenario, using the calculator form's whole-euro arithmetic.

    Unlike in `score_homes`, payment, interest and cash flow are truncated to whole euros before
    later formulas use them, and the returns are one-decimal percentages. Listings are not shuffled.
    The result starts with the `passthrough_cols` from the home and the scenario.
    """
    homes = estimate_rents(listings, rates)
    price, loan, payment, months = map(col, ("p_compra", "hipoteca", "cuota", "months"))
    tax = truncate_to_bigint(price * (defaults.itp / 100))
    exact_payment = when(col("is_interest_free"), try_divide(loan, months)).otherwise(
        loan * col("annuity")
    )
    cash_flow = truncate_to_bigint(
        col("alquiler").cast("double") - payment - col("total_gastos") / 12
    )
    return (
        _cross_join_scenarios(homes, _compute_scenario_terms(scenarios, defaults))
        .withColumns(
            {
                "p_compra": coalesce("set_price", "precio"),
                "alquiler": coalesce("set_rent", "alquiler"),
            }
        )
        .withColumns(
            {
                "total_compra": try_add(try_add(price, tax), "one_off_costs"),
                "hipoteca": truncate_to_bigint(col("loan_share") * price),
            }
        )
        .withColumns(
            {
                "a_aportar": try_subtract("total_compra", loan),
                "cuota": truncate_to_bigint(exact_payment),
            }
        )
        .withColumn(
            "cuota_intereses",
            truncate_to_bigint(try_divide(payment * months - loan, months)),
        )
        .withColumn("cuota_amortizacion", try_subtract(payment, "cuota_intereses"))
        .transform(add_yields)
        .transform(add_cash_returns, cash_flow)
        .select(
            *passthrough_cols,
            *_AMOUNT_COLUMNS,
            *(percent_half_away(col(name)).alias(name) for name in RETURN_COLUMNS),
        )
    )


def build_scenario_inputs(
    listings: DataFrame,
    rates: DataFrame,
    scenarios: DataFrame,
    defaults: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Build spreadsheet inputs for each (listing, scenario) pair that has both a price and a rent.

    The transfer tax reflects any price override, and percentages are converted to fractions.
    """
    homes = estimate_rents(listings, rates).select(
        "p_id", "nombre", "url", "precio", "alquiler"
    )
    price = coalesce("set_price", "precio")
    input_exprs = {
        "p_compra": price,
        "itp": truncate_to_bigint(price * (defaults.itp / 100)),
        "otros_gastos": lit(0).cast("bigint"),
        "alquiler": coalesce("set_rent", "alquiler"),
        **{name: col(name) / 100 for name in ("financiado", "intereses_anuales")},
    }
    inputs = _cross_join_scenarios(
        homes, _fill_defaults(scenarios, defaults)
    ).withColumns(input_exprs)
    return inputs.dropna(subset=["p_compra", "alquiler"]).select(
        SCENARIO_INPUTS.columns
    )


def summarize_stress_scenarios(scored_scenarios: DataFrame) -> DataFrame:
    """Count homes with negative monthly cash flow and sum their shortfall per scenario and town."""
    group_cols = ["scenario_id", "town_key"]
    cash_flow = col("c_flow")
    group_stats = compute_medians(
        scored_scenarios,
        group_cols,
        cash_flow,
        losing=(cash_flow < 0).cast("int"),
        monthly_shortfall=greatest(try_subtract(lit(0), cash_flow), lit(0)),
    )
    return group_stats.filter(isnotnull("town_key") & (col("size") > 0)).select(
        *group_cols,
        col("size").alias("listings"),
        "losing",
        "monthly_shortfall",
        col("median").alias("median_c_flow"),
    )


def _fill_defaults(scenarios: DataFrame, defaults: Assumptions) -> DataFrame:
    """Fill null settings, except `set_price` and `set_rent`, whose defaults depend on the home."""
    settings = {
        name: value for name, value in asdict(defaults).items() if name != "itp"
    }
    return scenarios.select(
        "scenario_id",
        col("p_compra").alias("set_price"),
        col("alquiler").alias("set_rent"),
        *(coalesce(name, lit(value)).alias(name) for name, value in settings.items()),
    )


def _compute_scenario_terms(scenarios: DataFrame, defaults: Assumptions) -> DataFrame:
    """Precompute the terms that don't depend on the home, once per scenario."""
    monthly_rate = col("intereses_anuales") / 12 / 100
    months = col("plazo") * 12.0
    compound_factor = F.pow(1 + monthly_rate, months)
    return _fill_defaults(scenarios, defaults).select(
        "scenario_id",
        "set_price",
        "set_rent",
        reduce(try_add, ONE_OFF_COSTS).alias("one_off_costs"),
        reduce(try_add, YEARLY_COSTS).alias("total_gastos"),
        (col("financiado") / 100).alias("loan_share"),
        months.alias("months"),
        (monthly_rate == 0).alias("is_interest_free"),
        try_divide(compound_factor * monthly_rate, compound_factor - 1).alias(
            "annuity"
        ),
    )


def _cross_join_scenarios(homes: DataFrame, terms: DataFrame) -> DataFrame:
    """Cross join homes with scenarios without shuffling the homes."""
    num_blocks = max(1, math.ceil(terms.count() / SCENARIOS_PER_BLOCK))
    block_id = pmod(xxhash64("scenario_id"), num_blocks)
    scenario_blocks = (
        terms.filter(block_id == index)
        .agg(collect_list(struct(*terms.columns)))
        .scalar()
        for index in range(num_blocks)
    )
    joined_blocks = (
        homes.withColumn("_block", block).select(*homes.columns, inline("_block"))
        for block in scenario_blocks
    )
    return reduce(DataFrame.unionByName, joined_blocks)
