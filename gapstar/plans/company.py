"""The company star, built from non-financial filings of companies.

Input is one row per filing, every cell text as typed.  The star holds

* ``gender_gap_wide`` - one row per kept filing: the name and thirteen metrics as numbers;
* ``regione``, ``ateco``, ``anno`` - region, sector and year dimensions;
* ``aziende`` - distinct (name, sector, region) companies with foreign keys;
* ``report_dnf`` - one fact per company and reported metric.

Names listed in the exclusion table are left out of the company tables, but
the dimensions are built from every filing, so each has a null member that no
company may use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapstar.functions.cells import METRIC_PLACEHOLDERS, parse_number, strip_outer, to_number
from gapstar.operators.columns import keep_not_excluded, q, unpivot_cells, unpivot_present
from gapstar.operators.keys import dimension_sorted, expand_copies, reserve_keys, sequential_key, source_buckets
from gapstar.sources.tables import store

NAME = "Aziende_nel_Database"
SECTOR = "Settore"
REGION = "Regioni"

# The thirteen metric columns, in source order (this order numbers the facts).
METRICS = [
    "N_uomini_dipendenti",
    "N_donne_dipendenti",
    "Donne_nel_CdA_pct",
    "Donne_in_posizioni_manageriali_di_vertice_pct",
    "Disuguaglianza_salariale_di_genere_pct",
    "Eta_media_dipendenti_pct",
    "Dipendenti_con_eta_30_per",
    "Dipendenti_con_eta_30_50_per",
    "Dipendenti_con_eta_50_per",
    "Eta_media_in_CdA_pct",
    "Membri_del_CdA_con_eta_30_per",
    "Membri_del_CdA_con_eta_30_50_per",
    "Membri_del_CdA_con_eta_50_per",
]

# The seventeen source columns of a filing, name to remark.
SOURCE_COLUMNS = [NAME, SECTOR, REGION, *METRICS, "Note"]

# Year every filing reports on, and the seed of the company year dimension.
REPORT_YEAR = 2019
SEED_YEARS = [(1, REPORT_YEAR)]


def kept_filings(raw: DataFrame, excluded: DataFrame) -> DataFrame:
    """Filings whose name is null or not exactly (untrimmed, case-sensitive) an excluded name."""
    return keep_not_excluded(raw, NAME, excluded)


def wide_metrics(kept: DataFrame, lineage: bool = False, metrics: Sequence[str] = METRICS) -> DataFrame:
    """The name and the metrics read as numbers (placeholders and bad text give null)."""
    extra = [q("src_file"), q("src_line")] if lineage else []
    return kept.select(q(NAME), *[to_number(q(m)).alias(m) for m in metrics], *extra)


def company_wide(raw: DataFrame, excluded: DataFrame) -> DataFrame:
    """One row per kept filing: the name unchanged and its thirteen metrics as doubles."""
    return wide_metrics(kept_filings(raw, excluded))


def region_dimension(raw: DataFrame) -> DataFrame:
    """``id_regione, nome``: distinct regions as stored, code-point order, null last."""
    return dimension_sorted(raw, REGION, "id_regione", "nome")


def sector_dimension(raw: DataFrame) -> DataFrame:
    """``id_ateco, settore``: distinct sectors as stored, code-point order, null last."""
    return dimension_sorted(raw, SECTOR, "id_ateco", "settore")


def year_seed(spark) -> DataFrame:
    """``id_anno, valore``: the company year dimension, seeded with the report year."""
    return spark.createDataFrame(SEED_YEARS, "id_anno long, valore long")


def company_dimensions(raw: DataFrame) -> DataFrame:
    """All three company dimensions in one table: ``dimension, id, value``."""
    return dimensions_table(region_dimension(raw), sector_dimension(raw), year_seed(raw.sparkSession))


def dimensions_table(regions: DataFrame, sectors: DataFrame, years: DataFrame) -> DataFrame:
    """Stack the region, sector and year dimensions as ``dimension, id, value``."""
    return (
        regions.select(F.lit("regione").alias("dimension"), F.col("id_regione").alias("id"), F.col("nome").alias("value"))
        .unionByName(sectors.select(F.lit("ateco").alias("dimension"), F.col("id_ateco").alias("id"),
                                    F.col("settore").alias("value")))
        .unionByName(years.select(F.lit("anno").alias("dimension"), F.col("id_anno").alias("id"),
                                  F.col("valore").cast("string").alias("value")))
    )


def company_entities(raw: DataFrame, excluded: DataFrame, sectors: DataFrame | None = None,
                     regions: DataFrame | None = None) -> DataFrame:
    """``id_azienda, nome, cod_ateco, cod_regione``: distinct kept (name, sector, region).

    Companies are numbered by first appearance in source order.  Null equals
    null when triples are compared and when keys are looked up, so a null
    sector or region takes its dimension's null member.
    """
    sectors = sectors if sectors is not None else sector_dimension(raw)
    regions = regions if regions is not None else region_dimension(raw)
    kept = kept_filings(raw, excluded)
    triples = kept.groupBy(q(NAME).alias("nome"), q(SECTOR).alias("__s"), q(REGION).alias("__r")).agg(
        F.min(F.struct(F.col("src_file").alias("f"), F.col("src_line").alias("l"))).alias("__first")
    )
    numbered = sequential_key(
        triples,
        order=[F.col("__first.f"), F.col("__first.l")],
        key="id_azienda",
        buckets=source_buckets("__first.f", "__first.l"),
        collapse_copies=False,
    )
    keyed = (
        numbered.join(sectors, F.col("__s").eqNullSafe(F.col("settore")), "left")
        .join(regions.withColumnRenamed("nome", "__rn"), F.col("__r").eqNullSafe(F.col("__rn")), "left")
    )
    return keyed.select(
        "id_azienda", "nome", F.col("id_ateco").cast("long").alias("cod_ateco"),
        F.col("id_regione").cast("long").alias("cod_regione"),
    )


def report_year_key(year_dim: DataFrame):
    """The key of the report year in the stored year dimension, as a scalar subquery."""
    return year_dim.where(F.col("valore") == REPORT_YEAR).agg(F.min("id_anno").cast("long")).scalar()


def fact_cells(raw: DataFrame, excluded: DataFrame, entities: DataFrame | None = None,
               copies: str | None = None, metrics: Sequence[str] = METRICS) -> DataFrame:
    """``nome, cod_azienda, valore, src_file, src_line, __pos``: the company facts, not yet numbered.

    Each kept filing gives one candidate per non-null metric.  A candidate goes
    to every company with its name, so a name held by k companies gives k
    facts.  The filing joins the companies before it is unpivoted, which keeps
    the shuffled rows 13 times fewer.  Reports read these rows directly: they
    need the facts, not their report keys, so they skip the numbering, and
    only the ``metrics`` that they are about.

    With ``copies``, identical filings are first collapsed into one row, and
    the column of that name counts them; collapsing the wide filings moves far
    fewer rows than collapsing the unpivoted facts would.
    """
    ids = ["cod_azienda", "src_file", "src_line", *([copies] if copies is not None else [])]
    return unpivot_present(held_filings(raw, excluded, entities, copies, metrics), ids, metrics, "nome", "valore", "__pos")


def held_filings(raw: DataFrame, excluded: DataFrame, entities: DataFrame | None = None,
                 copies: str | None = None, metrics: Sequence[str] = METRICS) -> DataFrame:
    """The kept filings with their metrics as numbers, once for each company (``cod_azienda``) of their name.

    With ``copies``, identical filings are one row, and the column of that name counts them.
    """
    entities = entities if entities is not None else company_entities(raw, excluded)
    wide = wide_metrics(kept_filings(raw, excluded), lineage=True, metrics=metrics)
    if copies is not None:
        wide = wide.groupBy(*[q(c) for c in wide.columns]).agg(F.count(F.lit(1)).alias(copies))
    by_name = entities.select(F.col("nome").alias("__name"), F.col("id_azienda").alias("cod_azienda"))
    return wide.join(by_name, q(NAME).eqNullSafe(F.col("__name")), "inner")


def company_fact(raw: DataFrame, excluded: DataFrame, year_dim: DataFrame,
                 entities: DataFrame | None = None) -> DataFrame:
    """``id_report, nome, cod_azienda, valore, cod_anno``: one fact per company and metric.

    Facts (see :func:`fact_cells`) are numbered by metric position, then source
    order, then company key; copies of a filing take consecutive keys.  Filings
    are numbered before they are unpivoted and go to the companies with their
    name: each carries the keys of these companies and reserves a key for every
    reported metric, company and copy, so only wide filings are shuffled.
    """
    entities = entities if entities is not None else store(company_entities(raw, excluded), "companies")
    wide = wide_metrics(kept_filings(raw, excluded), lineage=True)
    wide = wide.groupBy(*[q(c) for c in wide.columns]).agg(F.count(F.lit(1)).alias("__copies"))
    # One company per sector and region that a name was filed with.
    holders = entities.groupBy(F.col("nome").alias("__name")).agg(F.sort_array(F.collect_list("id_azienda")).alias("__holders"))
    held = wide.join(holders, q(NAME).eqNullSafe(F.col("__name"))).drop("__name")
    reported = [F.when(q(m).isNotNull(), F.col("__copies") * F.size("__holders")).otherwise(0) for m in METRICS]
    numbered = reserve_keys(held, reported, order=["src_file", "src_line"], buckets=source_buckets(), key="__keys")
    cells = unpivot_present(numbered, ["__holders", "__keys", "__copies"], METRICS, "nome", "valore", "__pos")
    facts = cells.select("nome", "valore", "__copies", F.get("__keys", F.col("__pos") - 1).alias("__first"),
                         F.posexplode("__holders").alias("__rank", "cod_azienda"))
    facts = facts.withColumn("id_report", F.col("__first") + F.col("__rank") * F.col("__copies")).drop("__first", "__rank")
    return expand_copies(facts, "id_report", "__copies").select(
        "id_report", "nome", F.col("cod_azienda").cast("long"), "valore",
        report_year_key(year_dim).alias("cod_anno"),
    )


def company_name_conflicts(raw: DataFrame, excluded: DataFrame) -> DataFrame:
    """Names held by more than one company, and how many facts they multiply into.

    Aggregated in two steps - per (name, sector, region), then per name - so a
    hot name is combined map-side before it is shuffled.
    """
    kept = kept_filings(raw, excluded)
    present = sum((to_number(q(m)).isNotNull().cast("long") for m in METRICS), F.lit(0).cast("long"))
    per_triple = kept.groupBy(q(NAME).alias("nome"), q(SECTOR), q(REGION)).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(present).alias("cells")
    )
    per_name = per_triple.groupBy("nome").agg(
        F.count(F.lit(1)).alias("entity_count"),
        F.sum("rows").alias("filing_rows"),
        F.sum("cells").alias("cells"),
    )
    return per_name.where(F.col("entity_count") > 1).select(
        "nome", F.col("entity_count").cast("long"), F.col("filing_rows").cast("long"),
        (F.col("cells") * F.col("entity_count")).cast("long").alias("fact_rows"),
    )


def filings_invalid_metrics(raw: DataFrame) -> DataFrame:
    """Metric cells that are present but neither a placeholder nor a number (quarantine)."""
    cells = unpivot_cells(raw, ["src_file", "src_line"], METRICS, "column_name", "raw_value")
    trimmed = strip_outer(F.col("raw_value"))
    bad = (
        F.col("raw_value").isNotNull()
        & ~trimmed.isin(list(METRIC_PLACEHOLDERS))
        & parse_number(trimmed).isNull()
    )
    return cells.where(bad).select("src_file", "src_line", "column_name", "raw_value")


def company_fact_quality(raw: DataFrame, excluded: DataFrame) -> DataFrame:
    """Per metric, how the kept filings fill it: a number, a placeholder, other text, or nothing.

    ``position, metric, filings, reported, placeholder, invalid, missing``: the
    four counts add up to ``filings``.  ``reported`` is the number of facts the
    metric gives each company holding the filing's name.  One aggregate over
    the filings computes all thirteen metrics at once (one row per task is
    shuffled), and the single result row is unpivoted.
    """
    kept = kept_filings(raw, excluded)
    aggs = [F.count(F.lit(1)).alias("__filings")]
    for i, m in enumerate(METRICS):
        cell = q(m)
        trimmed = strip_outer(cell)
        placeholder = cell.isNotNull() & trimmed.isin(list(METRIC_PLACEHOLDERS))
        number = parse_number(trimmed).isNotNull()
        aggs += [
            F.count_if(number).alias(f"__r{i}"),
            F.count_if(placeholder).alias(f"__p{i}"),
            F.count_if(cell.isNotNull() & ~placeholder & ~number).alias(f"__i{i}"),
            F.count_if(cell.isNull()).alias(f"__m{i}"),
        ]
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(m).alias("metric"), F.col("__filings").alias("filings"),
            F.col(f"__r{i}").alias("reported"), F.col(f"__p{i}").alias("placeholder"),
            F.col(f"__i{i}").alias("invalid"), F.col(f"__m{i}").alias("missing"),
        )
        for i, m in enumerate(METRICS)
    ]
    return kept.agg(*aggs).select(F.inline(F.array(*entries))).select(
        F.col("position").cast("int"), "metric",
        *[F.col(c).cast("long") for c in ("filings", "reported", "placeholder", "invalid", "missing")],
    )


# --- Reference SQL (DuckDB) stating what each query returns -----------------


def _sql_trim(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _sql_number(c: str) -> str:
    t = _sql_trim(c)
    return f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') THEN TRY_CAST({t} AS DOUBLE) END"


_WIDE_COLS = ", ".join(f'{_sql_number(m)} AS {m}' for m in METRICS)

_CANDIDATES = "\n  UNION ALL ".join(
    f"SELECT {i} AS pos, '{m}' AS nome, {m} AS valore, {NAME} AS name, src_file, src_line FROM wide WHERE {m} IS NOT NULL"
    for i, m in enumerate(METRICS, start=1)
)

COMPANY_STAR_SQL = f"""
kept AS (
  SELECT * FROM filings_raw WHERE {NAME} IS NULL OR {NAME} NOT IN (SELECT nome FROM excluded_names)
),
wide AS (SELECT {NAME}, {_WIDE_COLS}, src_file, src_line FROM kept),
regione AS (
  SELECT row_number() OVER (ORDER BY {REGION} ASC NULLS LAST) AS id_regione, {REGION} AS nome
  FROM (SELECT DISTINCT {REGION} FROM filings_raw)
),
ateco AS (
  SELECT row_number() OVER (ORDER BY {SECTOR} ASC NULLS LAST) AS id_ateco, {SECTOR} AS settore
  FROM (SELECT DISTINCT {SECTOR} FROM filings_raw)
),
trip AS (
  SELECT {NAME} AS nome, {SECTOR} AS s, {REGION} AS r, min(src_file || chr(1) || lpad(CAST(src_line AS VARCHAR), 20, '0')) AS first
  FROM kept GROUP BY ALL
),
aziende AS (
  SELECT row_number() OVER (ORDER BY t.first) AS id_azienda, t.nome, a.id_ateco AS cod_ateco, g.id_regione AS cod_regione
  FROM trip t LEFT JOIN ateco a ON a.settore IS NOT DISTINCT FROM t.s
  LEFT JOIN regione g ON g.nome IS NOT DISTINCT FROM t.r
),
cand AS ({_CANDIDATES}),
report_dnf AS (
  SELECT row_number() OVER (ORDER BY c.pos, c.src_file, c.src_line, e.id_azienda) AS id_report, c.nome,
         e.id_azienda AS cod_azienda, c.valore,
         (SELECT min(id_anno) FROM year_dim WHERE valore = {REPORT_YEAR}) AS cod_anno
  FROM cand c JOIN aziende e ON e.nome IS NOT DISTINCT FROM c.name
)"""

COMPANY_WIDE_SQL = f"WITH {COMPANY_STAR_SQL} SELECT {NAME}, {', '.join(METRICS)} FROM wide"

COMPANY_DIMENSIONS_SQL = f"""WITH {COMPANY_STAR_SQL}
SELECT 'regione' AS dimension, id_regione AS id, nome AS value FROM regione
UNION ALL SELECT 'ateco', id_ateco, settore FROM ateco
UNION ALL SELECT 'anno', 1, '{REPORT_YEAR}'"""

COMPANY_ENTITIES_SQL = f"WITH {COMPANY_STAR_SQL} SELECT id_azienda, nome, cod_ateco, cod_regione FROM aziende"

COMPANY_FACT_SQL = f"WITH {COMPANY_STAR_SQL} SELECT id_report, nome, cod_azienda, valore, cod_anno FROM report_dnf"

COMPANY_NAME_CONFLICTS_SQL = f"""WITH {COMPANY_STAR_SQL},
cells AS (SELECT {NAME} AS nome, {' + '.join(f'CAST({m} IS NOT NULL AS BIGINT)' for m in METRICS)} AS n FROM wide),
per AS (
  SELECT k.{NAME} AS nome, count(DISTINCT (k.{SECTOR}, k.{REGION})) AS entity_count, count(*) AS filing_rows
  FROM kept k GROUP BY k.{NAME}
),
nc AS (SELECT nome, sum(n) AS n FROM cells GROUP BY nome)
SELECT p.nome, p.entity_count, p.filing_rows, CAST(nc.n * p.entity_count AS BIGINT) AS fact_rows
FROM per p JOIN nc ON nc.nome IS NOT DISTINCT FROM p.nome WHERE p.entity_count > 1"""

_PLACEHOLDER_LIST = ", ".join("'" + p.replace("'", "''") + "'" for p in METRIC_PLACEHOLDERS)

FILINGS_INVALID_METRICS_SQL = "\nUNION ALL ".join(
    f"SELECT src_file, src_line, '{m}' AS column_name, {m} AS raw_value FROM filings_raw "
    f"WHERE {m} IS NOT NULL AND {_sql_trim(m)} NOT IN ({_PLACEHOLDER_LIST}) AND ({_sql_number(m)}) IS NULL"
    for m in METRICS
)

COMPANY_FACT_QUALITY_SQL = "\nUNION ALL ".join(
    f"SELECT {i} AS position, '{m}' AS metric, count(*) AS filings, "
    f"count(*) FILTER (WHERE ({_sql_number(m)}) IS NOT NULL) AS reported, "
    f"count(*) FILTER (WHERE {m} IS NOT NULL AND {_sql_trim(m)} IN ({_PLACEHOLDER_LIST})) AS placeholder, "
    f"count(*) FILTER (WHERE {m} IS NOT NULL AND {_sql_trim(m)} NOT IN ({_PLACEHOLDER_LIST}) "
    f"AND ({_sql_number(m)}) IS NULL) AS invalid, "
    f"count(*) FILTER (WHERE {m} IS NULL) AS missing "
    f"FROM filings_raw WHERE {NAME} IS NULL OR {NAME} NOT IN (SELECT nome FROM excluded_names)"
    for i, m in enumerate(METRICS, start=1)
)
