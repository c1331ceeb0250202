"""Arithmetic on counts that is safe from overflow and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemart.functions.columns import ColumnOrName, any_of, as_column


def any_nonzero(*columns: ColumnOrName) -> Column:
    """Return true if any column is non-zero. Otherwise return false, or null if any column is null."""
    return any_of(*[as_column(column) != 0 for column in columns])


def is_number(column: ColumnOrName) -> Column:
    """Check whether the value is neither null nor NaN."""
    return as_column(column).isNotNull() & ~F.isnan(column)


def is_finite(column: ColumnOrName) -> Column:
    """Check whether the value is neither NaN nor infinite; null for null input."""
    return F.abs(column) < float("inf")


def wide(column: ColumnOrName) -> Column:
    """Cast a count to bigint, so that sums and differences of ints cannot overflow."""
    return as_column(column).cast("bigint")


def total(column: ColumnOrName) -> Column:
    """Aggregate a column into its sum; 0 if there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def whole_number(text: ColumnOrName) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint; null for any other string."""
    text = as_column(text)
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def rate(numerator: ColumnOrName, denominator: ColumnOrName, per: float = 1) -> Column:
    """Return ``numerator * per / denominator``; null unless ``denominator`` is positive."""
    denominator = as_column(denominator)
    return F.when(
        denominator > 0, F.try_divide(as_column(numerator) * float(per), denominator)
    )


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate non-null pairs into their Pearson correlation; null for fewer than two pairs or a constant column."""
    x, y = as_column(x), as_column(y)
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
