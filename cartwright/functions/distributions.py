"""Tail probabilities for significance tests, which Spark SQL does not provide."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    exp,
    least,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    when,
)

from cartwright.functions.columns import ColumnOrName, as_column

# Enough terms for twelve significant digits on either side of the cutoff between expansions.
_N_EXPANSION_TERMS = 60
_SERIES_CUTOFF_Z = 3.0


def normal_two_sided_p_value(z_score: ColumnOrName) -> Column:
    """Return the two-sided p-value of ``z_score`` under the standard normal distribution.

    Uses one minus a power series near 0, and Laplace's continued fraction in the tails to
    avoid catastrophic cancellation (Abramowitz and Stegun, 26.2.11 and 26.2.14).
    """
    z = F.abs(z_score)
    twice_density = exp(-z * z / 2) * math.sqrt(2 / math.pi)
    term_indices = sequence(lit(_N_EXPANSION_TERMS), lit(1))
    series = aggregate(
        term_indices, lit(1.0), lambda acc, n: 1 + acc * z * z / (2 * n + 1)
    )
    fraction = aggregate(term_indices, z, lambda acc, n: z + n / acc)
    return when(z < _SERIES_CUTOFF_Z, 1 - twice_density * z * series).otherwise(
        twice_density / fraction
    )


def chi_square_tail(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the chi-square upper tail probability for integer degrees of freedom ``dof``.

    Starts from the tail for one or two degrees of freedom and adds one term for every two more
    (Abramowitz and Stegun, 26.4.8). Terms are computed in log space to avoid underflow.
    """
    statistic = as_column(statistic)
    dof = as_column(dof)
    half_stat = statistic / 2
    is_odd = dof % 2 == 1
    shape = when(is_odd, 0.5).otherwise(1.0)
    log_gamma = when(is_odd, math.lgamma(1.5)).otherwise(0.0)
    initial_state = struct(
        when(is_odd, normal_two_sided_p_value(sqrt(statistic)))
        .otherwise(exp(-half_stat))
        .alias("tail"),
        (shape * log(half_stat) - half_stat - log_gamma).alias("log_term"),
        shape.alias("shape"),
    )

    def add_next_term(state: Column, _: Column) -> Column:
        return struct(
            (state.tail + exp(state.log_term)).alias("tail"),
            (state.log_term + log(half_stat / (state.shape + 1))).alias("log_term"),
            (state.shape + 1).alias("shape"),
        )

    steps = array_repeat(lit(0), ((dof - 1) / 2).cast("int"))
    tail = aggregate(steps, initial_state, add_next_term).tail
    return when(statistic == 0, 1.0).when(statistic > 0, least(tail, lit(1.0)))
