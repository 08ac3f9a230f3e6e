"""Company filings over several reporting years: one current filing per company and year.

Companies are known by their cleaned name (quotes and outer white space removed).  Of several filings of a
company for one year, the latest received counts, whole.  From these current filings come

* a star: ``anno`` (the year dimension, extended), ``aziende``, and one fact per company, year and reported metric;
* a history: the periods in which each company kept its sector and region.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapstar.functions.cells import clean_text, leading_year, to_number
from gapstar.operators.columns import q, unpivot_present
from gapstar.operators.keys import dimension_extend
from gapstar.plans.company import METRICS, NAME, REGION, SECTOR, kept_filings
from gapstar.plans.indicator import year_lookup

YEAR = "Anno_rendicontazione"


def cleaned_filings(raw: DataFrame, excluded: DataFrame) -> DataFrame:
    """``azienda, settore, regione`` cleaned, ``anno`` read, and the ``filing`` as delivered; without excluded names."""

    def cleaned(column: str) -> Column:
        return F.nullif(clean_text(q(column)), F.lit(""))

    return kept_filings(raw, excluded).select(
        cleaned(NAME).alias("azienda"), cleaned(SECTOR).alias("settore"), cleaned(REGION).alias("regione"),
        leading_year(q(YEAR)).alias("anno"), F.struct(*[q(c) for c in raw.columns]).alias("filing"))


def is_usable() -> Column:
    """Whether a cleaned filing has a name and a year."""
    return F.col("azienda").isNotNull() & F.col("anno").isNotNull()


def set_aside(cleaned: DataFrame) -> DataFrame:
    """Filings without a name or a readable year, as delivered, and the ``reason``."""
    reason = F.when(F.col("azienda").isNull(), "no company name").otherwise("unreadable year")
    return cleaned.where(~is_usable()).select(reason.alias("reason"), "filing.*")


def current_filings(cleaned: DataFrame) -> DataFrame:
    """``azienda, anno, settore, regione`` and the metrics as numbers: the current filing of each company and year.

    That is the latest received, of equals the last in source order.  Input order and repeated rows don't matter.
    """
    read = F.struct("settore", "regione", *[to_number(F.col("filing")[m]).alias(m) for m in METRICS])
    age = F.struct("filing.received_at", "filing.src_file", "filing.src_line")
    return (cleaned.where(is_usable()).select("azienda", "anno", read.alias("read"), age.alias("age"))
            .groupBy("azienda", "anno").agg(F.max_by("read", "age").alias("read")).select("azienda", "anno", "read.*"))


def filing_years(current: DataFrame, year_dim: DataFrame) -> DataFrame:
    """The year dimension with the filings' years that it lacks appended in ascending order."""
    return dimension_extend(year_dim, current.select(F.col("anno").cast("long").alias("valore")), "id_anno", "valore")


def companies(current: DataFrame) -> DataFrame:
    """``azienda, settore, regione, first_year, last_year``: each company as its latest year's filing has it."""
    latest = F.max_by(F.struct("settore", "regione"), "anno").alias("latest")
    return (current.groupBy("azienda").agg(latest, F.min("anno").alias("first_year"), F.max("anno").alias("last_year"))
            .select("azienda", "latest.settore", "latest.regione", "first_year", "last_year"))


def yearly_facts(current: DataFrame, years: DataFrame) -> DataFrame:
    """``azienda, anno, settore, regione, nome, valore, cod_anno``: one row per current filing and reported metric."""
    facts = unpivot_present(current, ["azienda", "anno", "settore", "regione"], METRICS, "nome", "valore")
    return facts.join(year_lookup(years), F.col("anno") == F.col("__year"), "left").drop("__year")


def company_history(current: DataFrame) -> DataFrame:
    """``azienda, settore, regione, from_year, to_year``: the periods in which a company kept its sector and region.

    A period starts with a filing whose sector or region differs from the one before (null equals null) and ends
    the year before the next period starts; the last one is open.  So every year from a company's first filing
    on lies in exactly one period.
    """
    by_year = Window.partitionBy("azienda").orderBy("anno")
    place = F.struct("settore", "regione")
    starts = current.withColumn("__before", F.lag(place).over(by_year)).where(
        F.col("__before").isNull() | ~place.eqNullSafe(F.col("__before")))
    return starts.select("azienda", "settore", "regione", F.col("anno").alias("from_year"),
                         (F.lead("anno").over(by_year) - 1).alias("to_year"))


# --- Reference SQL (DuckDB) ---------------------------------------------------

_WHITE = "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '"


def _clean_sql(column: str) -> str:
    return f"nullif(trim(replace({column}, '\"', ''), {_WHITE}), '')"


_NUMBERS = ", ".join(
    f"CASE WHEN regexp_full_match(trim({m}, {_WHITE}), '[+-]?[0-9.]+([eE][+-]?[0-9]+)?') "
    f"THEN try_cast(trim({m}, {_WHITE}) AS DOUBLE) END AS {m}" for m in METRICS)

_CURRENT_SQL = f"""cleaned AS (
  SELECT {_clean_sql(NAME)} AS azienda, {_clean_sql(SECTOR)} AS settore, {_clean_sql(REGION)} AS regione,
         CASE WHEN regexp_matches({YEAR}, '^[0-9]{{4}}') THEN CAST(left({YEAR}, 4) AS INTEGER) END AS anno,
         {_NUMBERS}, received_at, src_file, src_line
  FROM filings_yearly_raw WHERE {NAME} IS NULL OR {NAME} NOT IN (SELECT nome FROM excluded_names)
),
filing AS (
  SELECT * FROM cleaned WHERE azienda IS NOT NULL AND anno IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY azienda, anno ORDER BY received_at DESC, src_file DESC, src_line DESC) = 1
)"""

COMPANY_STAR_BY_YEAR_SQL = f"""WITH {_CURRENT_SQL},
added AS (SELECT DISTINCT anno FROM filing WHERE anno NOT IN (SELECT valore FROM year_dim)),
years AS (
  SELECT id_anno, valore FROM year_dim
  UNION ALL SELECT (SELECT max(id_anno) FROM year_dim) + row_number() OVER (ORDER BY anno), anno FROM added
),
facts AS (UNPIVOT (SELECT azienda, anno, settore, regione, {', '.join(METRICS)} FROM filing)
          ON {', '.join(METRICS)} INTO NAME nome VALUE valore)
SELECT azienda, anno, settore, regione, nome, valore, (SELECT min(id_anno) FROM years y WHERE y.valore = anno) AS cod_anno
FROM facts"""

COMPANY_HISTORY_SQL = f"""WITH {_CURRENT_SQL},
marked AS (
  SELECT azienda, settore, regione, anno, lag(anno) OVER w AS earlier, lag(settore) OVER w AS s, lag(regione) OVER w AS r
  FROM filing WINDOW w AS (PARTITION BY azienda ORDER BY anno)
)
SELECT azienda, settore, regione, anno AS from_year,
       lead(anno) OVER (PARTITION BY azienda ORDER BY anno) - 1 AS to_year
FROM marked WHERE earlier IS NULL OR s IS DISTINCT FROM settore OR r IS DISTINCT FROM regione"""
