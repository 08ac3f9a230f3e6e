"""One company for every way its name is spelt.

Names mean the same company if they are equal without case, accents, white space and punctuation.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapstar.functions.cells import clean_text
from gapstar.operators.columns import q
from gapstar.plans.company import NAME


@F.pandas_udf(T.StringType())
def decomposed(text: pd.Series) -> pd.Series:
    """Accents as characters of their own (Unicode NFD), which Spark has no function for."""
    return text.str.normalize("NFD")


def name_key(name: str | Column) -> Column:
    """The letters and digits of a name without accents, in upper case; null if it has none."""
    return F.nullif(F.upper(F.regexp_replace(decomposed(name), r"[^\p{L}\p{N}]", "")), F.lit(""))


def company_registry(excluded: DataFrame, *filings: DataFrame) -> DataFrame:
    """``nome, azienda, filings``: each name as filed, its company's standard name and its number of filings.

    ``filings`` are tables of company filings; copies of a row count once.  A company's standard name is its most
    filed one, apart from double quotes and outer white space; of equals the first in code-point order.  Names
    without a letter or digit have no row, nor have companies that match an excluded name in any spelling.
    """
    rows = [table.select(F.lit(i).alias("table"), q(NAME).alias("nome"), "src_file", "src_line")
            for i, table in enumerate(filings)]
    for other in rows[1:]:
        rows[0] = rows[0].unionByName(other)
    names = rows[0].where(F.col("nome").isNotNull()).distinct().groupBy("nome").agg(F.count(F.lit(1)).alias("filings"))
    named = names.withColumn("key", name_key("nome")).where(F.col("key").isNotNull())
    named = named.join(excluded.select(name_key("nome").alias("key")), "key", "left_anti")
    spelt = named.groupBy("key", clean_text("nome").alias("azienda")).agg(F.sum("filings").alias("n"))
    standard = spelt.groupBy("key").agg(F.min(F.struct(-F.col("n"), "azienda")).alias("best"))
    return named.join(standard, "key").select("nome", F.col("best.azienda").alias("azienda"), "filings")


# --- Reference SQL (DuckDB) ---------------------------------------------------

_KEY_SQL = r"nullif(regexp_replace(upper(strip_accents({})), '[^\p{{L}}\p{{N}}]', '', 'g'), '')"

COMPANY_REGISTRY_SQL = f"""WITH filed AS (
  SELECT DISTINCT 1, {NAME} AS nome, src_file, src_line FROM filings_raw
  UNION ALL SELECT DISTINCT 2, {NAME}, src_file, src_line FROM filings_yearly_raw
),
named AS (
  SELECT nome, {_KEY_SQL.format('nome')} AS key, count(*) AS filings,
         trim(replace(nome, '"', ''), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS cleaned
  FROM filed GROUP BY nome
),
spelt AS (SELECT key, cleaned, sum(filings) AS n FROM named GROUP BY ALL),
standard AS (SELECT key, cleaned AS azienda FROM spelt QUALIFY row_number() OVER (PARTITION BY key ORDER BY n DESC, cleaned) = 1)
SELECT nome, azienda, filings FROM named JOIN standard USING (key)
WHERE key NOT IN (SELECT {_KEY_SQL.format('nome')} FROM excluded_names WHERE {_KEY_SQL.format('nome')} IS NOT NULL)"""
