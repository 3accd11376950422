"""Failure rates of groups, shrunk towards a prior that is estimated from all groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def prior(groups: DataFrame) -> tuple[float, float]:
    """(mean, strength) of a beta prior fitted by moments to groups with columns n and bad.

    The strength is the number of imagined observations: large when groups hardly differ
    beyond chance, small when they differ much. It lies between 2 and 10,000. Without
    any observation the mean is 0.5.
    """
    n, bad = F.col("n").cast("double"), F.col("bad").cast("double")
    row = (
        groups.where("n > 0")
        .agg(
            F.sum(n).alias("n"),
            F.sum(bad).alias("bad"),
            F.sum(n * n).alias("nn"),
            F.sum(bad * bad / n).alias("rates"),
            F.count("*").alias("groups"),
        )
        .first()
    )
    total, failed = row["n"] or 0.0, row["bad"] or 0.0
    mean = (failed + 0.5) / (total + 1)
    if row["groups"] < 2:
        return mean, 2.0
    chance = mean * (1 - mean)
    between = row["rates"] - failed * failed / total - (row["groups"] - 1) * chance
    room = (total - row["nn"] / total - (row["groups"] - 1)) * chance
    alike = between / room if room > 0 else 0.0
    return mean, min(10_000.0, max(2.0, 1 / alike - 1 if alike > 0 else 10_000.0))


def shrunk(n: Column, bad: Column, mean: Column, strength: Column) -> Column:
    """Posterior mean of a group's failure rate."""
    return (bad + mean * strength) / (n + strength)


def surely_above(rate: Column, n: Column, strength: Column, limit: float) -> Column:
    """True where about 95 % of the posterior lies above `limit`."""
    spread = F.sqrt(rate * (1 - rate) / (n + strength + 1))
    return rate - 1.645 * spread > limit
