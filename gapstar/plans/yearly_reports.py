"""Reports over all reporting years of company filings, and over the women's way from university to the board.

They read the current filings and the yearly facts of :mod:`gapstar.plans.company_years`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapstar.plans import company_years as cy
from gapstar.plans.enrolment import _SUMS_SQL, _TOTALS_SQL, enrolment_sums
from gapstar.plans.reports import BOARD, MANAGERS, MEN, WOMEN


def company_change(facts: DataFrame) -> DataFrame:
    """How far each company has moved on every metric between the first and the last year that it reported it.

    ``azienda, nome, first_year, first_value, last_year, last_value, change``, for metrics reported in at least two years.
    """
    ends = facts.groupBy("azienda", "nome").agg(F.min(F.struct("anno", "valore")).alias("first"),
                                               F.max(F.struct("anno", "valore")).alias("last"))
    return ends.where("first.anno < last.anno").select(
        "azienda", "nome", F.col("first.anno").alias("first_year"), F.col("first.valore").alias("first_value"),
        F.col("last.anno").alias("last_year"), F.col("last.valore").alias("last_value"),
        (F.col("last.valore") - F.col("first.valore")).alias("change"))


def sector_benchmark(facts: DataFrame) -> DataFrame:
    """Each company's value among those of its sector, per metric and year.

    ``azienda, anno, settore, nome, valore``; ``peers``, how many values the sector has, its own included; their
    ``median``; and how many are ``lower`` and ``higher``.  Ranks are worked out over distinct values with counts, so
    a sector that holds much of the table puts few rows into one window.
    """
    group = ["settore", "anno", "nome"]
    rows = facts.where(F.col("settore").isNotNull())
    whole = Window.partitionBy(*group)
    below = whole.orderBy("valore").rowsBetween(Window.unboundedPreceding, -1)
    values = rows.groupBy(*group, "valore").agg(F.count(F.lit(1)).alias("same")).select(
        "*", F.sum("same").over(whole).alias("peers"), F.coalesce(F.sum("same").over(below), F.lit(0)).alias("lower"))
    reached = F.col("lower") + F.col("same")

    def middle(rank):
        return F.min(F.when(reached >= rank, F.col("valore"))).over(whole)

    values = values.withColumn("median", (middle(F.floor((F.col("peers") + 1) / 2)) + middle(F.floor(F.col("peers") / 2) + 1)) / 2)
    return rows.join(values, [*group, "valore"]).select(
        "azienda", "anno", "settore", "nome", "valore", "peers", "median", "lower", (F.col("peers") - reached).alias("higher"))


def women_by_stage(enrolment: DataFrame, current: DataFrame) -> DataFrame:
    """``anno, stage, share``: the percentage of women among students, employees, top managers and on boards.

    Students and employees are counted; the other two are averages over the companies that report them.  A year
    without data has no row for that stage.
    """
    def counted(women, men):
        return F.try_divide(100 * F.sum(women), F.sum(women) + F.sum(men))

    students = enrolment_sums(enrolment).groupBy(F.col("year").alias("anno")).agg(
        counted(F.col("num_iscritti_f"), F.col("num_iscritti_m")).alias("students"))
    both = F.col(WOMEN).isNotNull() & F.col(MEN).isNotNull()
    companies = current.groupBy("anno").agg(
        counted(F.when(both, F.col(WOMEN)), F.when(both, F.col(MEN))).alias("employees"),
        F.avg(MANAGERS).alias("managers"), F.avg(BOARD).alias("board"))

    def long(table: DataFrame, *stages: str) -> DataFrame:
        rows = F.inline(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).cast("double").alias("share")) for s in stages]))
        return table.select(F.col("anno").cast("int"), rows).where("share is not null")

    return long(students, "students").unionByName(long(companies, "employees", "managers", "board"))


# --- Reference SQL (DuckDB) ---------------------------------------------------

_FACTS_SQL = f"facts AS ({cy.COMPANY_STAR_BY_YEAR_SQL})"

REPORT_COMPANY_CHANGE_SQL = f"""WITH {_FACTS_SQL}
SELECT azienda, nome, min(anno) AS first_year, arg_min(valore, anno) AS first_value, max(anno) AS last_year,
       arg_max(valore, anno) AS last_value, arg_max(valore, anno) - arg_min(valore, anno) AS change
FROM facts GROUP BY azienda, nome HAVING count(*) > 1"""

REPORT_SECTOR_BENCHMARK_SQL = f"""WITH {_FACTS_SQL}
SELECT azienda, anno, settore, nome, valore, count(*) OVER g AS peers, median(valore) OVER g AS median,
       rank() OVER (PARTITION BY settore, anno, nome ORDER BY valore) - 1 AS lower,
       rank() OVER (PARTITION BY settore, anno, nome ORDER BY valore DESC) - 1 AS higher
FROM facts WHERE settore IS NOT NULL WINDOW g AS (PARTITION BY settore, anno, nome)"""

REPORT_WOMEN_BY_STAGE_SQL = f"""WITH {_TOTALS_SQL}, {_SUMS_SQL}, {cy._CURRENT_SQL},
stages AS (
  SELECT yr AS anno, 'students' AS stage, 100 * sum(w) / nullif(sum(w) + sum(m), 0) AS share FROM sums GROUP BY yr
  UNION ALL SELECT anno, 'employees', 100 * sum({WOMEN}) / nullif(sum({WOMEN}) + sum({MEN}), 0)
  FROM filing WHERE {WOMEN} IS NOT NULL AND {MEN} IS NOT NULL GROUP BY anno
  UNION ALL SELECT anno, 'managers', avg({MANAGERS}) FROM filing GROUP BY anno
  UNION ALL SELECT anno, 'board', avg({BOARD}) FROM filing GROUP BY anno
)
SELECT anno, stage, share FROM stages WHERE share IS NOT NULL"""
