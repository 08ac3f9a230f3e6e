"""Estimates of the gender pay ratio, which about half of all company filings leave out.

A company's pay ratio changes little over the years, so its other filings tell most.  Companies that report
it once or never get the average of the narrowest group that others report it in.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapstar.plans.reports import PAY

#: Groups whose average may stand for a filing's pay ratio, narrowest first.
GROUPS = (["azienda"], ["settore", "regione"], ["settore"], [])

#: Ratios beyond this many percent count as this many in averages.
LARGEST = 10**12


def pay_ratio_estimates(current: DataFrame) -> DataFrame:
    """``azienda, anno, reported, estimate``: the pay ratio of each current filing as reported and as estimated.

    ``current`` has one filing per company and year.  An estimate is the average over all *other* filings of the
    same company; without any, over those of its sector and region, its sector, or all.  It is null only if no
    other filing reports a ratio.  Sums are decimals, so taking a filing's own ratio off them leaves no trace of it.
    """
    largest = F.lit(float(LARGEST))
    ratio = F.when(F.col("reported").isNotNull(), F.greatest(F.least("reported", largest), -largest)).cast("decimal(38,12)")
    estimated = current.select("azienda", "anno", "settore", "regione", F.col(PAY).alias("reported")).withColumn("own", ratio)
    has_own = F.col("own").isNotNull().cast("long")
    estimates = []
    for i, group in enumerate(GROUPS):
        names = {column: f"{column}_{i}" for column in group}
        sums = estimated.groupBy(*[F.col(c).alias(name) for c, name in names.items()]).agg(
            F.sum("own").alias(f"sum_{i}"), F.count("own").alias(f"n_{i}"))
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(name)) for c, name in names.items()], F.lit(True))
        estimated = estimated.join(sums, same, "left")
        others = F.col(f"n_{i}") - has_own
        rest = (F.col(f"sum_{i}") - F.coalesce("own", F.lit(0))).cast("double")
        estimates.append(F.when(others > 0, rest / others))
    return estimated.select("azienda", "anno", "reported", F.coalesce(*estimates).alias("estimate"))


def estimate_error(estimates: DataFrame) -> DataFrame:
    """``filings, error, spread``: over filings that report a ratio, how far estimates miss it on average.

    ``spread`` is what the overall average would miss it by.
    """
    known = estimates.where("reported is not null and estimate is not null")
    average = known.agg(F.avg("reported")).scalar()
    return known.agg(F.count(F.lit(1)).alias("filings"), F.avg(F.abs(F.col("estimate") - F.col("reported"))).alias("error"),
                     F.avg(F.abs(F.col("reported") - average)).alias("spread"))
