"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitised_text() -> Column:
    """Return the ``text`` column with null as empty and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark would otherwise re-evaluate it for every use inside an array function.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def running_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array in log n passes, doubling the offset each pass."""

    def scan_step(sums: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - offset)))

    def prefix_scan(values: Column) -> Column:
        last_step = F.log2(F.size(values) + 1).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), values, scan_step)

    return let(numbers, prefix_scan)
