"""The enrolment star: years, fields of study and male/female enrolment facts.

Input is the university enrolment extract: one row per academic year,
university, field of study and sex, with national totals on rows whose
university is ``TOTALE ATENEI``.  The star holds

* ``anno``    - the shared year dimension, extended with new academic start years;
* ``facolta`` - fields of study, numbered in code-point order with null last;
* ``analisi`` - men and women enrolled per (year, field), or one fact per row.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gapstar.functions.cells import leading_year, normalize_label, strict_leading_year, strip_outer
from gapstar.operators.columns import pivot_sum, resolve_aliases
from gapstar.operators.keys import dimension_extend, dimension_sorted, sequential_key, source_buckets
from gapstar.sources.tables import tasks_for

log = logging.getLogger(__name__)

# University name that marks national-total rows, matched exactly.
NATIONAL_TOTAL = "TOTALE ATENEI"

# Column roles of an enrolment extract and their accepted header names, in
# priority order (exact, case-sensitive).
ENROLMENT_ROLES = {
    "anno": ["ANNO"],
    "ateneo": ["AteneoNOME"],
    "facolta": ["DESC_FoET2013", "nome_facolta"],
    "sesso": ["SEX", "Sesso", "Genere", "sesso", "sesso_agg"],
    "iscritti": ["ISC", "num_iscritti"],
}

# Normalised sex labels that are counted, and the fact column each fills.
SEX_COLUMNS = {"M": "num_iscritti_m", "F": "num_iscritti_f"}

LINEAGE = ["src_file", "src_line", "loaded_at"]


def standardize(raw: DataFrame) -> DataFrame:
    """Resolve column aliases to ``anno, ateneo, facolta, sesso, iscritti`` plus lineage."""
    keep = [c for c in LINEAGE if c in raw.columns]
    return resolve_aliases(raw, ENROLMENT_ROLES, keep=keep)


def national_totals(raw: DataFrame) -> DataFrame:
    """National-total rows with a strictly parsed ``year``; a bad year fails the job."""
    rows = standardize(raw).where(F.col("ateneo") == NATIONAL_TOTAL)
    return rows.withColumn("year", strict_leading_year("anno"))


def enrolment_years(raw: DataFrame, year_dim: DataFrame) -> DataFrame:
    """Extend the stored year dimension with the start years of national totals."""
    years = national_totals(raw).select(F.col("year").cast("long").alias("valore"))
    return dimension_extend(year_dim.select("id_anno", "valore"), years, "id_anno", "valore")


def enrolment_fields(raw: DataFrame) -> DataFrame:
    """Field-of-study dimension over national totals: ``id_facolta, nome``."""
    totals = standardize(raw).where(F.col("ateneo") == NATIONAL_TOTAL)
    return dimension_sorted(totals, "facolta", "id_facolta", "nome")


def enrolment_sums(raw: DataFrame) -> DataFrame:
    """Men and women enrolled per (year, field) over national totals.

    Rows with a null field or sex are dropped; other sexes add nothing but
    still make their group exist; null counts add nothing.
    """
    totals = national_totals(raw).withColumn("sex", normalize_label("sesso"))
    eligible = totals.where(F.col("facolta").isNotNull() & F.col("sex").isNotNull())
    return pivot_sum(eligible, [F.col("year"), F.col("facolta")], "sex", "iscritti", SEX_COLUMNS)


def _year_lookup(years: DataFrame) -> DataFrame:
    # One key per year value even if the stored dimension repeats a value.
    return years.groupBy(F.col("valore").cast("int").alias("__year")).agg(F.min("id_anno").alias("cod_anno"))


def enrolment_fact(
    raw: DataFrame,
    year_dim: DataFrame,
    years: DataFrame | None = None,
    fields: DataFrame | None = None,
    orphans: Observation | None = None,
) -> DataFrame:
    """The summed enrolment fact ``id_analisi, num_iscritti_m, num_iscritti_f, cod_facolta, cod_anno``.

    Sums are taken before keys are looked up, so the joins see one row per
    group.  Facts are numbered by year value, then field in code-point order.
    Pass ``orphans`` to count facts whose keys did not resolve.
    """
    years = years if years is not None else enrolment_years(raw, year_dim)
    fields = fields if fields is not None else enrolment_fields(raw)
    sums = enrolment_sums(raw)
    keyed = (
        sums.join(fields.select(F.col("nome").alias("__f"), "id_facolta"), F.col("facolta") == F.col("__f"), "left")
        .join(_year_lookup(years), F.col("year") == F.col("__year"), "left")
    )
    numbered = sequential_key(
        keyed.select("year", "facolta", "num_iscritti_m", "num_iscritti_f", "id_facolta", "cod_anno"),
        order=["year", "facolta"],
        key="id_analisi",
        buckets=["year"],
        collapse_copies=False,
    )
    out = numbered.select(
        "id_analisi", "num_iscritti_m", "num_iscritti_f",
        F.col("id_facolta").cast("long").alias("cod_facolta"), F.col("cod_anno").cast("long"),
    )
    if orphans is not None:
        out = out.observe(orphans, F.count_if(F.col("cod_facolta").isNull() | F.col("cod_anno").isNull()).alias("orphans"))
    return out


def warn_orphans(orphans: Observation, what: str) -> int:
    """Log a warning with the number of facts whose keys did not resolve."""
    count = int(orphans.get.get("orphans", 0) or 0)
    if count:
        log.warning("%s: %d facts have a foreign key that did not resolve", what, count)
    return count


def enrolment_fact_long(raw: DataFrame, year_dim: DataFrame, years: DataFrame | None = None,
                        fields: DataFrame | None = None) -> DataFrame:
    """One fact per national-total row, in source order, without summing or sex."""
    years = years if years is not None else enrolment_years(raw, year_dim)
    fields = fields if fields is not None else enrolment_fields(raw)
    totals = national_totals(raw)
    keyed = (
        totals.join(fields.select(F.col("nome").alias("__f"), "id_facolta"),
                    F.col("facolta").eqNullSafe(F.col("__f")), "left")
        .join(_year_lookup(years), F.col("year") == F.col("__year"), "left")
        .select(
            F.col("iscritti").cast("long").alias("num_iscritti"),
            F.col("id_facolta").cast("long").alias("cod_facolta"),
            F.col("cod_anno").cast("long"),
            "src_file", "src_line",
        )
    )
    numbered = sequential_key(keyed, order=["src_file", "src_line"], key="id_analisi", buckets=source_buckets())
    return numbered.select("id_analisi", "num_iscritti", "cod_facolta", "cod_anno")


def enrolment_by_university(raw: DataFrame) -> DataFrame:
    """Men and women enrolled per university and academic year, below the national totals.

    Rows with an unreadable year or a null sex are left out.
    """
    rows = standardize(raw)
    below = rows.where(F.col("ateneo").isNotNull() & (normalize_label("ateneo") != NATIONAL_TOTAL))
    dated = below.withColumn("year", leading_year("anno")).withColumn("sex", normalize_label("sesso"))
    eligible = dated.where(F.col("year").isNotNull() & F.col("sex").isNotNull())
    sums = pivot_sum(eligible, [F.col("ateneo"), F.col("year").alias("anno")], "sex", "iscritti", SEX_COLUMNS)
    return sums.select("ateneo", F.col("anno").cast("int"), "num_iscritti_m", "num_iscritti_f")


def enrolment_bad_years(raw: DataFrame) -> DataFrame:
    """Rows whose academic year does not start with four digits (quarantine)."""
    return raw.where(F.col("ANNO").isNull() | ~F.col("ANNO").rlike(r"^[0-9]{4}"))


def enrolment_sex_labels(raw: DataFrame) -> DataFrame:
    """Census of raw sex labels and what normalisation makes of them."""
    rows = standardize(raw)
    census = rows.groupBy(F.col("sesso")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("iscritti"), F.lit(0)).cast("long").alias("isc_total"),
    )
    norm = normalize_label("sesso")
    return census.select(
        "sesso",
        norm.alias("normalised"),
        F.coalesce(norm.isin(list(SEX_COLUMNS)), F.lit(False)).alias("counted"),
        "rows",
        "isc_total",
    )


def enrolment_totals_check(raw: DataFrame) -> DataFrame:
    """The national totals against the sum of the universities, per year, field and sex.

    ``anno, facolta, sesso, total, universities, difference``.  Texts are compared without padding and case, and
    copies of a row count once.  A side without rows is null, and so is the difference then.
    """
    columns = ["ANNO", "AteneoNOME", "DESC_FoET2013", "Sesso", "ISC", "src_file", "src_line"]
    named = raw.select(*columns).where(F.col("AteneoNOME").isNotNull() & F.col("DESC_FoET2013").isNotNull())
    rows = named.repartition(tasks_for(raw), "src_file", "src_line").distinct().select(
        leading_year("ANNO").alias("anno"), normalize_label("DESC_FoET2013").alias("facolta"), normalize_label("Sesso").alias("sesso"),
        (normalize_label("AteneoNOME") == NATIONAL_TOTAL).alias("national"), F.coalesce("ISC", F.lit(0)).alias("students"))
    sums = rows.where(F.col("anno").isNotNull() & F.col("sesso").isin("M", "F")).groupBy("anno", "facolta", "sesso").agg(
        F.sum(F.when(F.col("national"), F.col("students"))).alias("total"),
        F.sum(F.when(~F.col("national"), F.col("students"))).alias("universities"))
    return sums.withColumn("difference", F.col("total") - F.col("universities"))


def report_enrolment_by_field(fact: DataFrame, fields: DataFrame, years: DataFrame,
                              first_year: int = 2009, last_year: int = 2019) -> DataFrame:
    """Women and men enrolled per field over academic years ``first_year``..``last_year``.

    The range applies to the year value, never to its key.
    """
    in_range = years.where(F.col("valore").between(first_year, last_year)).select(
        F.col("id_anno").alias("__y")
    )
    totals = (
        fact.join(in_range, F.col("cod_anno") == F.col("__y"), "left_semi")
        .groupBy("cod_facolta")
        .agg(F.sum("num_iscritti_f").alias("women"), F.sum("num_iscritti_m").alias("men"))
    )
    named = totals.join(fields, F.col("cod_facolta") == F.col("id_facolta"), "inner")
    return named.select(F.col("nome").alias("facolta"), F.col("women").cast("long"), F.col("men").cast("long"))


def report_enrolment_share_by_field(fact: DataFrame, fields: DataFrame, years: DataFrame) -> DataFrame:
    """``facolta, anno, women, men, share_women`` per fact: the share of women enrolled.

    ``anno`` is the academic start year (the dimension value, never its key);
    ``share_women`` is women over women and men, null when both are 0.  The
    fact already holds one row per year and field, so this is two lookups
    against small dimensions; a fact whose key did not resolve keeps a null.
    """
    named = (
        fact.join(fields.select(F.col("id_facolta"), F.col("nome").alias("facolta")),
                  F.col("cod_facolta") == F.col("id_facolta"), "left")
        .join(_year_lookup_by_key(years), F.col("cod_anno") == F.col("__k"), "left")
    )
    women, men = F.col("num_iscritti_f"), F.col("num_iscritti_m")
    total = women + men
    return named.select(
        "facolta", F.col("__year").alias("anno"), women.cast("long").alias("women"), men.cast("long").alias("men"),
        F.when(total > 0, women / total).alias("share_women"),
    )


def _year_lookup_by_key(years: DataFrame) -> DataFrame:
    return years.select(F.col("id_anno").alias("__k"), F.col("valore").cast("int").alias("__year"))


def sequential_row_key(raw: DataFrame) -> DataFrame:
    """Number every row 1..n in source order (file, then line), copies consecutive."""
    return sequential_key(raw, order=["src_file", "src_line"], key="row_key", buckets=source_buckets(), tasks=tasks_for(raw))


# --- Reference SQL (DuckDB) stating what each query returns -----------------

_TOTALS_SQL = """
tot AS (
  SELECT *, CASE WHEN regexp_matches(ANNO, '^[0-9]{4}') THEN CAST(substr(ANNO, 1, 4) AS INTEGER)
               ELSE error('unreadable academic year') END AS yr
  FROM enrolment_raw WHERE AteneoNOME = 'TOTALE ATENEI'
),
years AS (
  SELECT id_anno, valore FROM year_dim
  UNION ALL
  SELECT (SELECT coalesce(max(id_anno), 0) FROM year_dim) + row_number() OVER (ORDER BY yr), yr
  FROM (SELECT DISTINCT yr FROM tot WHERE yr NOT IN (SELECT valore FROM year_dim))
),
fields AS (
  SELECT row_number() OVER (ORDER BY DESC_FoET2013 ASC NULLS LAST) AS id_facolta, DESC_FoET2013 AS nome
  FROM (SELECT DISTINCT DESC_FoET2013 FROM tot)
)"""

ENROLMENT_YEARS_SQL = f"WITH {_TOTALS_SQL} SELECT id_anno, valore FROM years"

ENROLMENT_FIELDS_SQL = f"WITH {_TOTALS_SQL} SELECT id_facolta, nome FROM fields"

_SUMS_SQL = """
sums AS (
  SELECT yr, DESC_FoET2013 AS f,
         coalesce(sum(ISC) FILTER (WHERE upper(regexp_replace(Sesso, '^\\s+|\\s+$', '', 'g')) = 'M'), 0) AS m,
         coalesce(sum(ISC) FILTER (WHERE upper(regexp_replace(Sesso, '^\\s+|\\s+$', '', 'g')) = 'F'), 0) AS w
  FROM tot WHERE DESC_FoET2013 IS NOT NULL AND Sesso IS NOT NULL
  GROUP BY yr, DESC_FoET2013
)"""

ENROLMENT_FACT_SQL = f"""
WITH {_TOTALS_SQL}, {_SUMS_SQL}
SELECT row_number() OVER (ORDER BY s.yr, s.f) AS id_analisi, CAST(s.m AS BIGINT) AS num_iscritti_m,
       CAST(s.w AS BIGINT) AS num_iscritti_f, fl.id_facolta AS cod_facolta, y.id_anno AS cod_anno
FROM sums s LEFT JOIN fields fl ON fl.nome = s.f LEFT JOIN years y ON y.valore = s.yr
"""

ENROLMENT_FACT_LONG_SQL = f"""
WITH {_TOTALS_SQL}
SELECT row_number() OVER (ORDER BY t.src_file, t.src_line) AS id_analisi, t.ISC AS num_iscritti,
       fl.id_facolta AS cod_facolta, y.id_anno AS cod_anno
FROM tot t LEFT JOIN fields fl ON fl.nome IS NOT DISTINCT FROM t.DESC_FoET2013
LEFT JOIN years y ON y.valore = t.yr
"""

ENROLMENT_BY_UNIVERSITY_SQL = """
WITH r AS (
  SELECT AteneoNOME AS ateneo, CAST(substr(ANNO, 1, 4) AS INTEGER) AS anno,
         upper(regexp_replace(Sesso, '^\\s+|\\s+$', '', 'g')) AS sex, ISC
  FROM enrolment_raw
  WHERE AteneoNOME IS NOT NULL AND upper(regexp_replace(AteneoNOME, '^\\s+|\\s+$', '', 'g')) <> 'TOTALE ATENEI'
    AND regexp_matches(ANNO, '^[0-9]{4}') AND Sesso IS NOT NULL
)
SELECT ateneo, anno, CAST(coalesce(sum(ISC) FILTER (WHERE sex = 'M'), 0) AS BIGINT) AS num_iscritti_m,
       CAST(coalesce(sum(ISC) FILTER (WHERE sex = 'F'), 0) AS BIGINT) AS num_iscritti_f
FROM r GROUP BY ateneo, anno
"""

ENROLMENT_BAD_YEARS_SQL = """
SELECT * FROM enrolment_raw WHERE ANNO IS NULL OR NOT regexp_matches(ANNO, '^[0-9]{4}')
"""

ENROLMENT_SEX_LABELS_SQL = """
SELECT Sesso AS sesso, upper(regexp_replace(Sesso, '^\\s+|\\s+$', '', 'g')) AS normalised,
       coalesce(upper(regexp_replace(Sesso, '^\\s+|\\s+$', '', 'g')) IN ('M', 'F'), false) AS counted,
       count(*) AS rows, CAST(coalesce(sum(ISC), 0) AS BIGINT) AS isc_total
FROM enrolment_raw GROUP BY Sesso
"""

REPORT_ENROLMENT_BY_FIELD_SQL = f"""
WITH {_TOTALS_SQL}, {_SUMS_SQL}
SELECT s.f AS facolta, CAST(sum(s.w) AS BIGINT) AS women, CAST(sum(s.m) AS BIGINT) AS men
FROM sums s WHERE s.yr BETWEEN 2009 AND 2019 GROUP BY s.f
"""

REPORT_ENROLMENT_SHARE_BY_FIELD_SQL = f"""
WITH {_TOTALS_SQL}, {_SUMS_SQL}
SELECT s.f AS facolta, s.yr AS anno, CAST(s.w AS BIGINT) AS women, CAST(s.m AS BIGINT) AS men,
       CASE WHEN s.w + s.m > 0 THEN s.w / (s.w + s.m) END AS share_women
FROM sums s
"""

SEQUENTIAL_ROW_KEY_SQL = """
SELECT row_number() OVER (ORDER BY src_file, src_line) AS row_key, * FROM enrolment_raw
"""


ENROLMENT_TOTALS_CHECK_SQL = """WITH t AS (
  SELECT DISTINCT ANNO, src_file, src_line, ISC, upper(regexp_replace(AteneoNOME, '^\\s+|\\s+$', '', 'g')) AS who,
         upper(regexp_replace(DESC_FoET2013, '^\\s+|\\s+$', '', 'g')) AS facolta,
         upper(regexp_replace(Sesso, '^\\s+|\\s+$', '', 'g')) AS sesso
  FROM enrolment_raw WHERE regexp_matches(ANNO, '^[0-9]{4}') AND AteneoNOME IS NOT NULL AND DESC_FoET2013 IS NOT NULL
),
s AS (
  SELECT CAST(left(ANNO, 4) AS INTEGER) AS anno, facolta, sesso,
         CAST(sum(coalesce(ISC, 0)) FILTER (WHERE who = 'TOTALE ATENEI') AS BIGINT) AS total,
         CAST(sum(coalesce(ISC, 0)) FILTER (WHERE who <> 'TOTALE ATENEI') AS BIGINT) AS universities
  FROM t WHERE sesso IN ('M', 'F') GROUP BY ALL
)
SELECT *, total - universities AS difference FROM s"""
