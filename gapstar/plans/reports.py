"""Reports on the company star: headcounts, board and management shares, pay disclosure.

Each report names a fact's sector and region through its company.  Reports
that aggregate first reduce the fact to one row per company (map-side
combined), so the join with the company table moves one row per company
instead of one per fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapstar.plans.company import COMPANY_STAR_SQL

BOARD = "Donne_nel_CdA_pct"
MANAGERS = "Donne_in_posizioni_manageriali_di_vertice_pct"
PAY = "Disuguaglianza_salariale_di_genere_pct"
WOMEN = "N_donne_dipendenti"
MEN = "N_uomini_dipendenti"

# Short names of the two leadership metrics in the regional report.
SHARE_METRICS = {"board": BOARD, "managers": MANAGERS}

MIN_REGION_FACTS = 3


def named_companies(entities: DataFrame, sectors: DataFrame, regions: DataFrame) -> DataFrame:
    """``cod_azienda, azienda, settore, regione``: companies with their dimension values."""
    return (
        entities.join(sectors, F.col("cod_ateco") == F.col("id_ateco"), "left")
        .join(regions.select(F.col("id_regione"), F.col("nome").alias("regione")),
              F.col("cod_regione") == F.col("id_regione"), "left")
        .select(F.col("id_azienda").alias("cod_azienda"), F.col("nome").alias("azienda"), "settore", "regione")
    )


def in_sectors(companies: DataFrame, sectors: Sequence[str] | None) -> DataFrame:
    """Companies of the listed sectors (exact values), or all companies when ``sectors`` is None."""
    return companies if sectors is None else companies.where(F.col("settore").isin(list(sectors)))


def report_headcount_by_sector(fact: DataFrame, companies: DataFrame,
                               sectors: Sequence[str] | None = None) -> DataFrame:
    """``settore, women, men``: employees summed per sector."""
    companies = in_sectors(companies, sectors)
    per_company = (
        fact.where(F.col("nome").isin(WOMEN, MEN))
        .groupBy("cod_azienda")
        .agg(
            F.sum(F.when(F.col("nome") == WOMEN, F.col("valore"))).alias("women"),
            F.sum(F.when(F.col("nome") == MEN, F.col("valore"))).alias("men"),
        )
    )
    return (
        per_company.join(companies, "cod_azienda")
        .groupBy("settore")
        .agg(F.sum("women").alias("women"), F.sum("men").alias("men"))
    )


def _share_list(fact: DataFrame, companies: DataFrame, metric: str, sectors: Sequence[str] | None) -> DataFrame:
    return (
        fact.where(F.col("nome") == metric)
        .join(in_sectors(companies, sectors), "cod_azienda")
        .select("settore", "azienda", F.col("valore").alias("pct"))
    )


def report_board_share(fact: DataFrame, companies: DataFrame, sectors: Sequence[str] | None = None) -> DataFrame:
    """``settore, azienda, pct``: women on each company's board."""
    return _share_list(fact, companies, BOARD, sectors)


def report_manager_share(fact: DataFrame, companies: DataFrame, sectors: Sequence[str] | None = None) -> DataFrame:
    """``settore, azienda, pct``: women in each company's top management."""
    return _share_list(fact, companies, MANAGERS, sectors)


def report_pay_disclosure(fact: DataFrame, companies: DataFrame, sectors: Sequence[str] | None = None) -> DataFrame:
    """``settore, companies, missing, lo, hi``: who omits the pay metric, and its range."""
    pay = fact.where(F.col("nome") == PAY).groupBy("cod_azienda").agg(
        F.min("valore").alias("lo"), F.max("valore").alias("hi")
    )
    return (
        in_sectors(companies, sectors).join(pay, "cod_azienda", "left")
        .groupBy("settore")
        .agg(
            F.count(F.lit(1)).alias("companies"),
            F.count_if(F.col("lo").isNull()).alias("missing"),
            F.min("lo").alias("lo"),
            F.max("hi").alias("hi"),
        )
        .select("settore", F.col("companies").cast("long"), F.col("missing").cast("long"), "lo", "hi")
    )


def report_region_average(fact: DataFrame, companies: DataFrame, min_n: int = MIN_REGION_FACTS,
                          sectors: Sequence[str] | None = None) -> DataFrame:
    """``regione, metric, n, mean``: board and management shares per region with enough facts."""
    short = F.when(F.col("nome") == BOARD, F.lit("board")).when(F.col("nome") == MANAGERS, F.lit("managers"))
    per_company = (
        fact.where(F.col("nome").isin(BOARD, MANAGERS))
        .groupBy("cod_azienda", short.alias("metric"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("valore").alias("total"))
    )
    return (
        per_company.join(in_sectors(companies, sectors), "cod_azienda")
        .groupBy("regione", "metric")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .where(F.col("n") >= min_n)
        .select("regione", "metric", F.col("n").cast("long"), (F.col("total") / F.col("n")).alias("mean"))
    )


def report_leadership_gap(fact: DataFrame, companies: DataFrame, sectors: Sequence[str] | None = None) -> DataFrame:
    """``settore, board, managers, gap``: average board share minus management share."""
    per_company = (
        fact.where(F.col("nome").isin(BOARD, MANAGERS))
        .groupBy("cod_azienda")
        .agg(
            F.sum(F.when(F.col("nome") == BOARD, F.col("valore"))).alias("b_sum"),
            F.count(F.when(F.col("nome") == BOARD, F.col("valore"))).alias("b_n"),
            F.sum(F.when(F.col("nome") == MANAGERS, F.col("valore"))).alias("m_sum"),
            F.count(F.when(F.col("nome") == MANAGERS, F.col("valore"))).alias("m_n"),
        )
    )
    per_sector = (
        per_company.join(in_sectors(companies, sectors), "cod_azienda")
        .groupBy("settore")
        .agg(F.sum("b_sum").alias("b_sum"), F.sum("b_n").alias("b_n"),
             F.sum("m_sum").alias("m_sum"), F.sum("m_n").alias("m_n"))
    )
    board = F.when(F.col("b_n") > 0, F.col("b_sum") / F.col("b_n"))
    managers = F.when(F.col("m_n") > 0, F.col("m_sum") / F.col("m_n"))
    return per_sector.select("settore", board.alias("board"), managers.alias("managers"),
                             (board - managers).alias("gap"))


# --- Reference SQL (DuckDB) stating what each report returns ----------------

_NAMED_SQL = f"""WITH {COMPANY_STAR_SQL},
named AS (
  SELECT f.nome AS metric, f.valore, e.id_azienda, e.nome AS azienda, a.settore, g.nome AS regione
  FROM report_dnf f JOIN aziende e ON e.id_azienda = f.cod_azienda
  LEFT JOIN ateco a ON a.id_ateco = e.cod_ateco LEFT JOIN regione g ON g.id_regione = e.cod_regione
)"""

REPORT_HEADCOUNT_BY_SECTOR_SQL = f"""{_NAMED_SQL}
SELECT settore, sum(valore) FILTER (WHERE metric = '{WOMEN}') AS women,
       sum(valore) FILTER (WHERE metric = '{MEN}') AS men
FROM named WHERE metric IN ('{WOMEN}', '{MEN}') GROUP BY settore"""

REPORT_BOARD_SHARE_SQL = f"{_NAMED_SQL} SELECT settore, azienda, valore AS pct FROM named WHERE metric = '{BOARD}'"

REPORT_MANAGER_SHARE_SQL = f"{_NAMED_SQL} SELECT settore, azienda, valore AS pct FROM named WHERE metric = '{MANAGERS}'"

REPORT_PAY_DISCLOSURE_SQL = f"""WITH {COMPANY_STAR_SQL},
pay AS (SELECT cod_azienda, min(valore) AS lo, max(valore) AS hi FROM report_dnf WHERE nome = '{PAY}' GROUP BY cod_azienda)
SELECT a.settore, count(*) AS companies, count(*) FILTER (WHERE p.cod_azienda IS NULL) AS missing,
       min(p.lo) AS lo, max(p.hi) AS hi
FROM aziende e LEFT JOIN ateco a ON a.id_ateco = e.cod_ateco LEFT JOIN pay p ON p.cod_azienda = e.id_azienda
GROUP BY a.settore"""

REPORT_REGION_AVERAGE_SQL = f"""{_NAMED_SQL}
SELECT regione, CASE metric WHEN '{BOARD}' THEN 'board' ELSE 'managers' END AS metric,
       count(*) AS n, avg(valore) AS mean
FROM named WHERE metric IN ('{BOARD}', '{MANAGERS}') GROUP BY ALL HAVING count(*) >= {MIN_REGION_FACTS}"""

REPORT_LEADERSHIP_GAP_SQL = f"""{_NAMED_SQL}
SELECT settore, avg(valore) FILTER (WHERE metric = '{BOARD}') AS board,
       avg(valore) FILTER (WHERE metric = '{MANAGERS}') AS managers,
       avg(valore) FILTER (WHERE metric = '{BOARD}') - avg(valore) FILTER (WHERE metric = '{MANAGERS}') AS gap
FROM named WHERE metric IN ('{BOARD}', '{MANAGERS}') GROUP BY settore"""
