"""Column expressions for residuals and aggregate regression metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationcast.functions.values import ColumnOrName, as_column
from stationcast.schema import LABEL


def residual(
    actual: ColumnOrName = LABEL, predicted: ColumnOrName = "prediction"
) -> Column:
    """Return actual minus predicted. A positive residual means the prediction was too low."""
    return as_column(actual) - as_column(predicted)


def squared(column: ColumnOrName) -> Column:
    """Square the value by multiplication, which is much cheaper than `pow`."""
    value = as_column(column)
    return value * value


def mae(error: ColumnOrName) -> Column:
    """Aggregate function: return the mean absolute error."""
    return F.avg(F.abs(error))


def rmse(error: ColumnOrName) -> Column:
    """Aggregate function: return the root mean squared error."""
    return F.sqrt(F.avg(squared(error)))


def has_multiple_values(column: ColumnOrName) -> Column:
    """Aggregate function: check whether values differ, without the rounding error of a variance."""
    return F.min(column) < F.max(column)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: return Pearson's r, or null for a constant input, where `corr` fails."""
    stddev_product = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), stddev_product),
    )
