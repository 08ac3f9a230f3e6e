"""The indicator star, built from yearly labour-market series.

Input is one row per series and release, wide by year: a packed key of five
comma-joined codes (frequency, work status, age band, unit, area) and one text
cell per year holding a number and an optional status flag.  The star holds

* ``tipo_misura`` - measures (work status + age band), by first appearance;
* ``metodo_aggr`` - aggregation methods (frequency + unit), by first appearance;
* ``observation`` - one fact per series row and year, keyed to measure, method and year.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from gapstar.functions.cells import cell_flag, cell_value, composite_label, legacy_cell_value, split_key
from gapstar.operators.columns import MissingColumnError, q, unpivot_cells, year_columns
from gapstar.operators.keys import dimension_first_seen, expand_copies, sequential_key, source_buckets
from gapstar.sources.tables import stored_version, write_next_version

log = logging.getLogger(__name__)

KEY = "freq_wstatus_age_unit_geo"
CODES = ["freq", "wstatus", "age", "unit", "geo"]
LINEAGE = ["src_file", "src_line", "released_at"]


def series_years(raw: DataFrame) -> list[tuple[str, int]]:
    """Year columns (``y`` plus four digits) in file order; fails when there are none."""
    years = year_columns(raw, "y")
    if not years:
        raise MissingColumnError("no year columns named 'y' followed by four digits")
    return years


def with_codes(raw: DataFrame) -> DataFrame:
    """Add the five codes of the packed key; short keys get nulls, long keys fail the job."""
    return raw.select("*", *split_key(q(KEY), CODES))


def with_labels(df: DataFrame) -> DataFrame:
    """Add the measure label (work status, age) and method label (frequency, unit)."""
    return df.withColumn("__measure", composite_label("wstatus", "age")).withColumn(
        "__method", composite_label("freq", "unit")
    )


def indicator_clean(raw: DataFrame) -> DataFrame:
    """Codes, then a value and a flag per year column, then the lineage columns."""
    years = series_years(raw)
    cells = []
    for c, y in years:
        cells += [cell_value(q(c)).alias(str(y)), cell_flag(q(c)).alias(f"{y}_flag")]
    return with_codes(raw).select(*CODES, *cells, *LINEAGE)


def _long_cells(df: DataFrame, keep: list[str]) -> DataFrame:
    years = series_years(df)
    return unpivot_cells(df, keep, [c for c, _ in years], "anno", "__cell", labels=[y for _, y in years])


def indicator_long(raw: DataFrame) -> DataFrame:
    """One row per series row and year, missing values kept (16 rows per input row)."""
    long = _long_cells(with_codes(raw), [*CODES, *LINEAGE])
    return long.select(
        *CODES, F.col("anno").cast("int"),
        cell_value("__cell").alias("valore"), cell_flag("__cell").alias("flag"),
        *LINEAGE,
    )


def measure_dimension(raw: DataFrame) -> DataFrame:
    """``label, id_misura``: measures numbered by first appearance over every release."""
    return dimension_first_seen(with_labels(with_codes(raw)), "__measure", "id_misura", "label")


def method_dimension(raw: DataFrame) -> DataFrame:
    """``label, id_aggr``: aggregation methods numbered by first appearance."""
    return dimension_first_seen(with_labels(with_codes(raw)), "__method", "id_aggr", "label")


def indicator_dimensions(raw: DataFrame) -> DataFrame:
    """Both dimensions in one table: ``dimension, label, id``."""
    return dimensions_table(measure_dimension(raw), method_dimension(raw))


def dimensions_table(measures: DataFrame, methods: DataFrame) -> DataFrame:
    """Stack the measure and method dimensions as ``dimension, label, id``."""
    return (
        measures.select(F.lit("tipo_misura").alias("dimension"), "label", F.col("id_misura").alias("id"))
        .unionByName(methods.select(F.lit("metodo_aggr").alias("dimension"), "label", F.col("id_aggr").alias("id")))
    )


def warn_unresolved_years(orphans: Observation) -> int:
    """Log a warning with the number of facts whose year the year dimension lacks."""
    count = int(orphans.get.get("orphans", 0) or 0)
    if count:
        log.warning("observation: %d facts have a year the year dimension lacks", count)
    return count


def year_lookup(year_dim: DataFrame) -> DataFrame:
    """``__year, cod_anno``: one key per calendar year of the year dimension."""
    return year_dim.groupBy(F.col("valore").cast("int").alias("__year")).agg(
        F.min("id_anno").cast("long").alias("cod_anno")
    )


def indicator_fact(
    raw: DataFrame,
    year_dim: DataFrame,
    legacy: bool = False,
    measures: DataFrame | None = None,
    methods: DataFrame | None = None,
    orphans: Observation | None = None,
) -> DataFrame:
    """The observation fact, one row per series row and year.

    Copies are counted, and measure and method keys looked up, on the wide
    rows before the unpivot, so those steps see 16 times fewer rows.  A year missing from
    ``year_dim`` gives a null ``cod_anno``; the row is kept.  With
    ``legacy=True`` values follow the original flag handling and there is no
    flag column.  Pass ``orphans`` to count unresolved year keys.
    """
    measures = measures if measures is not None else measure_dimension(raw)
    methods = methods if methods is not None else method_dimension(raw)
    columns = [KEY, *[c for c, _ in series_years(raw)], "src_file", "src_line"]
    distinct = raw.groupBy(*[q(c) for c in columns]).agg(F.count(F.lit(1)).alias("__copies"))
    labelled = with_labels(with_codes(distinct))
    keyed = (
        labelled.join(measures.select(F.col("label").alias("__ml"), "id_misura"),
                      F.col("__measure") == F.col("__ml"), "left")
        .join(methods.select(F.col("label").alias("__al"), "id_aggr"), F.col("__method") == F.col("__al"), "left")
        .withColumn("nome", F.concat_ws("_", F.coalesce(F.col("geo"), F.lit("NA")), "__measure", "__method"))
    )
    # Every series has a cell for each year, so years are numbered alike: one after the other, from the wide rows.
    rows = keyed.withColumn("__rows", F.col("__copies"))
    first = sequential_key(rows, order=["src_file", "src_line"], key="__first", buckets=source_buckets(), copies="__rows",
                           expand=False)
    per_year = first.agg(F.max(F.col("__first") + F.col("__copies") - 1)).scalar()
    years = sorted(year for _, year in series_years(raw))
    rank = F.array_position(F.array(*[F.lit(int(y)) for y in years]), F.col("anno")) - 1
    long = _long_cells(first, ["nome", "id_misura", "id_aggr", "geo", "__first", "__copies"])
    value = legacy_cell_value("__cell") if legacy else cell_value("__cell")
    cells = long.select(
        F.col("anno").cast("int").alias("anno"), "nome", "id_misura", "id_aggr", value.alias("valore"), "geo",
        *([] if legacy else [cell_flag("__cell").alias("flag")]), "__first", "__copies",
    ).join(year_lookup(year_dim), F.col("anno") == F.col("__year"), "left")
    numbered = expand_copies(cells.withColumn("id_observation", F.col("__first") + rank * per_year), "id_observation", "__copies")
    out = numbered.select(
        "id_observation", "nome", F.col("id_misura").cast("long").alias("cod_misura"), "cod_anno",
        F.col("id_aggr").cast("long").alias("cod_aggr"), "valore", "geo", *([] if legacy else ["flag"]),
    )
    if orphans is not None:
        out = out.observe(orphans, F.count_if(F.col("cod_anno").isNull()).alias("orphans"))
    return out


def indicator_fact_legacy(raw: DataFrame, year_dim: DataFrame) -> DataFrame:
    """The observation fact as the original job built it, losing values it cannot unflag."""
    return indicator_fact(raw, year_dim, legacy=True)


def indicator_orphan_years(raw: DataFrame, year_dim: DataFrame) -> DataFrame:
    """``anno, orphan_count``: fact rows per year that the stored year dimension lacks."""
    years = F.array(*[F.lit(year) for _, year in series_years(raw)])
    known = year_dim.select(F.col("valore").cast("int").alias("__year"))
    return (
        raw.agg(F.count(F.lit(1)).alias("orphan_count")).where("orphan_count > 0")  # every row has every year
        .select(F.explode(years).alias("anno"), "orphan_count")
        .join(known, F.col("anno") == F.col("__year"), "left_anti")
    )


def indicator_flag_summary(raw: DataFrame) -> DataFrame:
    """``anno, flag, has_value, cells``: cells counted by year, flag and presence of a value."""
    long = _long_cells(raw, [])
    return long.groupBy(
        F.col("anno").cast("int").alias("anno"),
        cell_flag("__cell").alias("flag"),
        cell_value("__cell").isNotNull().alias("has_value"),
    ).agg(F.count(F.lit(1)).alias("cells"))


def indicator_legacy_loss(raw: DataFrame) -> DataFrame:
    """``flag, lost_cells``: cells with a value by default that the original handling loses."""
    long = _long_cells(raw, [])
    lost = cell_value("__cell").isNotNull() & legacy_cell_value("__cell").isNull()
    return long.where(lost).groupBy(cell_flag("__cell").alias("flag")).agg(
        F.count(F.lit(1)).alias("lost_cells")
    )


def indicator_key_check(raw: DataFrame) -> DataFrame:
    """Rows whose packed key does not hold exactly five non-empty codes."""
    parts = F.split(q(KEY), ",", -1)
    bad = (F.size(parts) != len(CODES)) | F.exists(parts, lambda p: p == "")
    return raw.where(bad).select("src_file", "src_line", q(KEY).alias("series_key"),
                                 F.size(parts).cast("int").alias("parts"))


def latest_release(releases: DataFrame) -> DataFrame:
    """One row per packed key: its latest release (then latest in source order).

    A max over a struct led by the release time is an associative,
    commutative and idempotent merge, so releases may be applied in any order
    or twice, and hot keys are combined map-side.
    """
    cols = releases.columns
    rest = [c for c in cols if c not in (KEY, "released_at", "src_file", "src_line")]
    best = F.max(F.struct(
        F.col("released_at").alias("released_at"), F.col("src_file").alias("src_file"),
        F.col("src_line").alias("src_line"), *[q(c).alias(c) for c in rest],
    ))
    return releases.groupBy(q(KEY)).agg(best.alias("__best")).select(
        q(KEY), *[F.col(f"__best.`{c}`").alias(c) for c in cols if c != KEY]
    )


def upsert_latest_release(spark: SparkSession, releases: DataFrame, table: str) -> DataFrame:
    """Merge ``releases`` into the stored current-series table at ``table`` and return it.

    Series that ``releases`` doesn't mention stay as they are.  Columns may come and go between
    releases: a year that one side lacks is null there.  Each merge is a new version of the table.
    """
    version, current = stored_version(spark, table)
    if current is not None:
        releases = current.unionByName(releases, allowMissingColumns=True)
    return write_next_version(latest_release(releases), table, version)


def indicator_revisions(raw: DataFrame) -> DataFrame:
    """Every published value of each series and year, with the time during which it was current.

    ``series_key, anno, valore, flag, valid_from, valid_to``: successive releases with the same value and flag
    form one period, missing values too; the last one is open.  Of a series' rows released at the same time the
    latest in source order counts, so input order and repeated rows don't matter.
    """
    years = series_years(raw)
    releases = raw.groupBy(q(KEY).alias("series_key"), "released_at").agg(
        F.max(F.struct("src_file", "src_line", *[q(c) for c, _ in years])).alias("__r")).select("series_key", "released_at", "__r.*")
    cells = _long_cells(releases, ["series_key", "released_at"]).select(
        "series_key", F.col("anno").cast("int"), "released_at", F.struct(cell_value("__cell").alias("valore"), cell_flag("__cell").alias("flag")).alias("cell"))
    in_time = Window.partitionBy("series_key", "anno").orderBy("released_at")
    starts = cells.withColumn("__before", F.lag("cell").over(in_time)).where(
        F.col("__before").isNull() | ~F.col("cell").eqNullSafe(F.col("__before")))
    return starts.select("series_key", "anno", "cell.valore", "cell.flag", F.col("released_at").alias("valid_from"),
                         F.lead("released_at").over(in_time).alias("valid_to"))


GAP_UNIT = "PCT_PT"
GAP_FREQ = "A"
GAP_AREA = "XX_ALL"


def report_gap_by_year(raw: DataFrame, geo: str = GAP_AREA, unit: str = GAP_UNIT, freq: str = GAP_FREQ,
                       measures: list[str] | None = None) -> DataFrame:
    """One area's gender-gap series per calendar year, from the latest release of each series.

    Gap series are those in percentage points (``unit``) at frequency ``freq``.
    Returns ``anno, measure, valore, flag`` (long form); with ``measures``
    the measures become columns side by side instead, one row per year.
    Years are calendar years read from the column names, never year keys.
    """
    current = with_labels(with_codes(latest_release(raw)))
    chosen = current.where((F.col("geo") == geo) & (F.col("unit") == unit) & (F.col("freq") == freq))
    long = _long_cells(chosen, ["__measure"]).select(
        F.col("anno").cast("int").alias("anno"), F.col("__measure").alias("measure"),
        cell_value("__cell").alias("valore"), cell_flag("__cell").alias("flag"),
    )
    if measures is None:
        return long
    return long.groupBy("anno").pivot("measure", list(measures)).agg(F.max("valore"))


def area_gaps(raw: DataFrame, unit: str = GAP_UNIT, freq: str = GAP_FREQ) -> DataFrame:
    """``wstatus, age, anno, geo, valore``: all areas' gender gaps per measure and year, where there is a value.

    Uses the latest release of each series; keys that don't hold exactly five codes are left out.
    """
    codes = F.split(q(KEY), ",", -1)
    gaps = (F.size(codes) == len(CODES)) & (F.get(codes, F.lit(0)) == freq) & (F.get(codes, F.lit(3)) == unit)
    cells = _long_cells(with_codes(latest_release(raw.where(gaps))), ["wstatus", "age", "geo"])
    return cells.select("wstatus", "age", F.col("anno").cast("int").alias("anno"), "geo",
                        cell_value("__cell").alias("valore")).where(F.col("valore").isNotNull())


def report_gap_ranking(raw: DataFrame, overall: str = GAP_AREA, unit: str = GAP_UNIT, freq: str = GAP_FREQ) -> DataFrame:
    """All areas' gender gaps (see :func:`area_gaps`), ranked and set against the ``overall`` area.

    ``vs_all`` is null where the overall area has no value.  The widest gap has position 1, and
    equal values share a position.  A measure and year has one row per area at most, so its window
    stays as small as the list of areas.
    """
    rivals = Window.partitionBy("wstatus", "age", "anno")
    of_all = F.max(F.when(F.col("geo") == overall, F.col("valore"))).over(rivals)
    return area_gaps(raw, unit, freq).select(
        "wstatus", "age", "anno", "geo", "valore", (F.col("valore") - of_all).alias("vs_all"),
        F.rank().over(rivals.orderBy(F.desc("valore"))).cast("long").alias("position"),
    )


def report_gap_forecast(raw: DataFrame, unit: str = GAP_UNIT, freq: str = GAP_FREQ) -> DataFrame:
    """How fast each area's gender gap changes, and when it would close at that pace.

    ``wstatus, age, geo, years, last_year, slope, fitted, parity_year`` for areas with a value in at least two
    years: ``slope`` per year and ``fitted``, the value in ``last_year``, are those of the least-squares line through
    all years.  The line reaches 0 in ``parity_year``, which is null if the gap stays or grows.
    """
    nothing = 1e-9
    lines = area_gaps(raw, unit, freq).groupBy("wstatus", "age", "geo").agg(
        F.count(F.lit(1)).alias("years"), F.max("anno").alias("last_year"), F.regr_slope("valore", "anno").alias("slope"),
        F.avg("valore").alias("middle"), F.avg("anno").alias("middle_year"))
    fitted = F.col("middle") + F.col("slope") * (F.col("last_year") - F.col("middle_year"))
    reached = F.col("last_year") - F.try_divide("fitted", "slope")
    parity = F.when(F.abs("fitted") <= nothing, F.col("last_year").cast("double")).when(
        (F.abs("slope") > nothing) & (reached >= F.col("last_year")), reached)
    return lines.where("years > 1").withColumn("fitted", fitted).select(
        "wstatus", "age", "geo", "years", "last_year", "slope", "fitted", parity.alias("parity_year"))


# --- Reference SQL (DuckDB) stating what each query returns -----------------

_YEAR_NUMS = list(range(2009, 2025))
_NUM = "^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _value_sql(c: str) -> str:
    part = f"regexp_extract({_trim(c)}, '^(\\S*)', 1)"
    return f"CASE WHEN regexp_matches({part}, '{_NUM}') THEN TRY_CAST({part} AS DOUBLE) END"


def _flag_sql(c: str) -> str:
    rest = f"regexp_extract({_trim(c)}, '^\\S*\\s+([\\s\\S]*)$', 1)"
    return f"NULLIF({_trim(rest)}, '')"


def _legacy_sql(c: str) -> str:
    t = _trim(f"regexp_replace({c}, '\\s+[bu]', '', 'g')")
    return f"CASE WHEN regexp_matches({t}, '{_NUM}') THEN TRY_CAST({t} AS DOUBLE) END"


_CODES_SQL = ", ".join(f"string_split({KEY}, ',')[{i + 1}] AS {c}" for i, c in enumerate(CODES))

INDICATOR_LONG_CTE = "long AS (" + "\n  UNION ALL ".join(
    f"SELECT {_CODES_SQL}, {y} AS anno, {_value_sql(f'y{y}')} AS valore, {_flag_sql(f'y{y}')} AS flag, "
    f"{_legacy_sql(f'y{y}')} AS legacy, src_file, src_line, released_at FROM indicator_raw"
    for y in _YEAR_NUMS
) + ")"

INDICATOR_CLEAN_SQL = "SELECT " + _CODES_SQL + ", " + ", ".join(
    f'{_value_sql(f"y{y}")} AS "{y}", {_flag_sql(f"y{y}")} AS "{y}_flag"' for y in _YEAR_NUMS
) + ", src_file, src_line, released_at FROM indicator_raw"

INDICATOR_LONG_SQL = f"""WITH {INDICATOR_LONG_CTE}
SELECT freq, wstatus, age, unit, geo, CAST(anno AS INTEGER) AS anno, valore, flag, src_file, src_line, released_at FROM long"""

_DIMS_CTE = f"""
lab AS (
  SELECT coalesce(string_split({KEY}, ',')[2], 'NA') || '_' || coalesce(string_split({KEY}, ',')[3], 'NA') AS measure,
         coalesce(string_split({KEY}, ',')[1], 'NA') || '_' || coalesce(string_split({KEY}, ',')[4], 'NA') AS method,
         src_file || chr(1) || lpad(CAST(src_line AS VARCHAR), 20, '0') AS pos
  FROM indicator_raw
),
tipo_misura AS (SELECT measure AS label, row_number() OVER (ORDER BY min(pos)) AS id FROM lab GROUP BY measure),
metodo_aggr AS (SELECT method AS label, row_number() OVER (ORDER BY min(pos)) AS id FROM lab GROUP BY method)"""

INDICATOR_DIMENSIONS_SQL = f"""WITH {_DIMS_CTE}
SELECT 'tipo_misura' AS dimension, label, id FROM tipo_misura UNION ALL SELECT 'metodo_aggr', label, id FROM metodo_aggr"""


def _fact_sql(legacy: bool) -> str:
    value = "l.legacy" if legacy else "l.valore"
    flag = "" if legacy else ", l.flag"
    return f"""WITH {INDICATOR_LONG_CTE}, {_DIMS_CTE},
yl AS (SELECT CAST(valore AS INTEGER) AS y, min(id_anno) AS cod_anno FROM year_dim GROUP BY 1)
SELECT row_number() OVER (ORDER BY l.anno, l.src_file, l.src_line) AS id_observation,
       coalesce(l.geo, 'NA') || '_' || coalesce(l.wstatus, 'NA') || '_' || coalesce(l.age, 'NA') || '_' ||
       coalesce(l.freq, 'NA') || '_' || coalesce(l.unit, 'NA') AS nome,
       m.id AS cod_misura, yl.cod_anno, a.id AS cod_aggr, {value} AS valore, l.geo{flag}
FROM long l
LEFT JOIN tipo_misura m ON m.label = coalesce(l.wstatus, 'NA') || '_' || coalesce(l.age, 'NA')
LEFT JOIN metodo_aggr a ON a.label = coalesce(l.freq, 'NA') || '_' || coalesce(l.unit, 'NA')
LEFT JOIN yl ON yl.y = l.anno"""


INDICATOR_FACT_SQL = _fact_sql(False)
INDICATOR_FACT_LEGACY_SQL = _fact_sql(True)

INDICATOR_ORPHAN_YEARS_SQL = f"""WITH {INDICATOR_LONG_CTE}
SELECT CAST(anno AS INTEGER) AS anno, count(*) AS orphan_count FROM long
WHERE anno NOT IN (SELECT valore FROM year_dim) GROUP BY anno"""

INDICATOR_FLAG_SUMMARY_SQL = f"""WITH {INDICATOR_LONG_CTE}
SELECT CAST(anno AS INTEGER) AS anno, flag, valore IS NOT NULL AS has_value, count(*) AS cells FROM long GROUP BY ALL"""

INDICATOR_LEGACY_LOSS_SQL = f"""WITH {INDICATOR_LONG_CTE}
SELECT flag, count(*) AS lost_cells FROM long WHERE valore IS NOT NULL AND legacy IS NULL GROUP BY flag"""

INDICATOR_KEY_CHECK_SQL = f"""
SELECT src_file, src_line, {KEY} AS series_key, CAST(len(string_split({KEY}, ',')) AS INTEGER) AS parts
FROM indicator_raw
WHERE len(string_split({KEY}, ',')) <> 5 OR list_contains(string_split({KEY}, ','), '')"""

INDICATOR_LATEST_RELEASE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY released_at DESC, src_file DESC, src_line DESC) AS rn
  FROM indicator_raw
) WHERE rn = 1"""

REPORT_GAP_BY_YEAR_SQL = f"""WITH latest AS ({INDICATOR_LATEST_RELEASE_SQL}),
chosen AS (
  SELECT * FROM latest WHERE string_split({KEY}, ',')[5] = '{GAP_AREA}' AND string_split({KEY}, ',')[4] = '{GAP_UNIT}'
    AND string_split({KEY}, ',')[1] = '{GAP_FREQ}'
)
""" + "\nUNION ALL ".join(
    f"SELECT CAST({y} AS INTEGER) AS anno, coalesce(string_split({KEY}, ',')[2], 'NA') || '_' || "
    f"coalesce(string_split({KEY}, ',')[3], 'NA') AS measure, {_value_sql(f'y{y}')} AS valore, "
    f"{_flag_sql(f'y{y}')} AS flag FROM chosen"
    for y in _YEAR_NUMS
)

REPORT_GAP_RANKING_SQL = f"""WITH latest AS ({INDICATOR_LATEST_RELEASE_SQL}),
chosen AS (
  SELECT *, string_split({KEY}, ',') AS codes FROM latest
  WHERE len(string_split({KEY}, ',')) = 5 AND string_split({KEY}, ',')[1] = '{GAP_FREQ}'
    AND string_split({KEY}, ',')[4] = '{GAP_UNIT}'
),
gaps AS (
""" + "\n  UNION ALL ".join(
    f"SELECT codes[2] AS wstatus, codes[3] AS age, CAST({y} AS INTEGER) AS anno, codes[5] AS geo, "
    f"{_value_sql(f'y{y}')} AS valore FROM chosen"
    for y in _YEAR_NUMS
) + f"""
)
SELECT g.*, g.valore - o.valore AS vs_all,
  1 + (SELECT count(*) FROM gaps r WHERE r.wstatus = g.wstatus AND r.age = g.age AND r.anno = g.anno
       AND r.valore > g.valore) AS position
FROM gaps g LEFT JOIN gaps o ON o.wstatus = g.wstatus AND o.age = g.age AND o.anno = g.anno AND o.geo = '{GAP_AREA}'
WHERE g.valore IS NOT NULL"""


REPORT_GAP_FORECAST_SQL = f"""WITH ranked AS ({REPORT_GAP_RANKING_SQL}),
lines AS (
  SELECT wstatus, age, geo, count(*) AS years, max(anno) AS last_year, regr_slope(valore, anno) AS slope,
         avg(valore) + regr_slope(valore, anno) * (max(anno) - avg(anno)) AS fitted
  FROM ranked GROUP BY wstatus, age, geo HAVING count(*) > 1
)
SELECT *, CASE WHEN abs(fitted) <= 1e-9 THEN last_year
               WHEN abs(slope) > 1e-9 AND fitted / slope <= 0 THEN last_year - fitted / slope END AS parity_year
FROM lines"""

INDICATOR_REVISIONS_SQL = f"""WITH r AS (
  SELECT * FROM indicator_raw
  QUALIFY row_number() OVER (PARTITION BY {KEY}, released_at ORDER BY src_file DESC, src_line DESC) = 1
),
c AS (""" + " UNION ALL ".join(
    f"SELECT {KEY} AS series_key, CAST({y} AS INTEGER) AS anno, {_value_sql(f'y{y}')} AS valore, "
    f"{_flag_sql(f'y{y}')} AS flag, released_at FROM r" for y in range(2009, 2025)) + """),
m AS (
  SELECT *, lag(released_at) OVER w AS earlier, lag(valore) OVER w AS v, lag(flag) OVER w AS f
  FROM c WINDOW w AS (PARTITION BY series_key, anno ORDER BY released_at)
)
SELECT series_key, anno, valore, flag, released_at AS valid_from,
       lead(released_at) OVER (PARTITION BY series_key, anno ORDER BY released_at) AS valid_to
FROM m WHERE earlier IS NULL OR v IS DISTINCT FROM valore OR f IS DISTINCT FROM flag"""
