"""Fact tables maintained continuously while raw rows arrive as a stream.

* Company facts: kept filings are unpivoted into metric candidates (append
  sink) while a stateful de-duplication keeps the distinct (name, sector,
  region) companies (append sink).  The fact view joins the two, so a late
  filing that gives a name a new sector also multiplies that name's earlier
  facts, exactly as the batch fact does.
* Enrolment totals: a streaming aggregation keeps running male/female sums per
  (year, field) in the state store; changed totals go to a changelog.
* Indicator observations: each series keeps its latest release - a max over
  (release time, source order), so late releases never overwrite newer ones.
  Changes are merged into a stored base from time to time.

Every stream runs with a checkpoint, so a restart resumes without losing or
repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapstar.functions.cells import cell_flag, cell_value, normalize_label, strict_leading_year, to_number
from gapstar.operators.columns import q, unpivot_cells, unpivot_present, year_columns
from gapstar.plans.company import METRICS, NAME, REGION, REPORT_YEAR, SECTOR
from gapstar.plans.enrolment import NATIONAL_TOTAL
from gapstar.plans.indicator import KEY, latest_release
from gapstar.sources.tables import complete_parts, read_written, write_table
from gapstar.streaming.common import append_to_table, file_limit, latest_changes, run_available, upsert_stream

#: Folders of changes beside a base before they are merged into a new one.
CHANGES_PER_BASE = 32


def _source(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    return spark.readStream.schema(schema).options(**file_limit(max_files)).parquet(path)


def company_fact_stream(spark: SparkSession, source: str, schema: T.StructType, excluded: DataFrame,
                        year_dim: DataFrame, out: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Process delivered filings at ``source``; returns the company facts so far.

    Columns: ``metric, azienda, settore, regione, valore, cod_anno``.
    """
    names = excluded.select(F.col("nome").alias("__excluded"))
    kept = _source(spark, source, schema, max_files).join(names, q(NAME) == F.col("__excluded"), "left_anti")

    wide = kept.select(q(NAME).alias("azienda"), *[to_number(q(m)).alias(m) for m in METRICS],
                       "src_file", "src_line")
    candidates = unpivot_present(wide, ["azienda", "src_file", "src_line"], METRICS, "metric", "valore")
    append_to_table(candidates, f"{out}/candidates", f"{checkpoint}/candidates")

    pairs = kept.select(q(NAME).alias("azienda"), q(SECTOR).alias("settore"), q(REGION).alias("regione"))
    append_to_table(pairs.dropDuplicates(["azienda", "settore", "regione"]), f"{out}/companies",
                    f"{checkpoint}/companies")
    return company_facts_view(spark, out, year_dim)


def company_facts_view(spark: SparkSession, out: str, year_dim: DataFrame) -> DataFrame:
    """Join the stored candidates with the stored companies of the same name."""
    candidates = spark.read.parquet(f"{out}/candidates")
    companies = spark.read.parquet(f"{out}/companies").withColumnRenamed("azienda", "__name")
    year_key = year_dim.where(F.col("valore") == REPORT_YEAR).agg(F.min("id_anno").cast("long")).scalar()
    return candidates.join(companies, F.col("azienda").eqNullSafe(F.col("__name")), "inner").select(
        "metric", "azienda", "settore", "regione", "valore", year_key.alias("cod_anno")
    )


def enrolment_fact_stream(spark: SparkSession, source: str, schema: T.StructType, out: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """Keep running enrolment totals per (year, field); returns ``anno, facolta, m, f`` so far.

    A national-total row whose year cannot be read fails the stream.
    """
    rows = _source(spark, source, schema, max_files).where(F.col("AteneoNOME") == NATIONAL_TOTAL)
    dated = rows.select(
        strict_leading_year("ANNO").alias("anno"), F.col("DESC_FoET2013").alias("facolta"),
        normalize_label("Sesso").alias("sex"), F.col("ISC"),
    )
    # Rows without a field or sex are left out after grouping, so their years are read, and checked, too.
    eligible = F.col("facolta").isNotNull() & F.col("sex").isNotNull()
    totals = dated.groupBy("anno", "facolta").agg(
        F.count_if(eligible).alias("eligible"),
        F.coalesce(F.sum(F.when(F.col("sex") == "M", F.col("ISC"))), F.lit(0)).cast("long").alias("num_iscritti_m"),
        F.coalesce(F.sum(F.when(F.col("sex") == "F", F.col("ISC"))), F.lit(0)).cast("long").alias("num_iscritti_f"),
    ).where("eligible > 0").drop("eligible")
    upsert_stream(totals, out, checkpoint)
    return latest_changes(spark, out, ["anno", "facolta"], ["num_iscritti_m", "num_iscritti_f"])


def indicator_observation_merge(spark: SparkSession, source: str, schema: T.StructType, out: str,
                                checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Upsert streamed releases into the current observation per (series, year).

    Returns ``series_key, anno, valore, flag, released_at``.  Applying a release again changes nothing, so a
    micro-batch that is replayed after a failure does no harm.
    """
    releases = _source(spark, source, schema, max_files)
    run_available(releases.writeStream.foreachBatch(lambda batch, _: merge_releases(batch, out))
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return current_observations(spark, out)


def _stored_releases(spark: SparkSession, out: str) -> tuple[int, list[str]]:
    """Highest number in use at ``out``, and the folders that hold the current releases: a base and later changes."""
    last_base, bases = complete_parts(spark, out, "base", "series")
    last_change, changes = complete_parts(spark, out, "change", "series")
    since = int(bases[-1].rsplit("-", 1)[1]) if bases else 0
    return max(last_base, last_change), bases[-1:] + [c for c in changes if int(c.rsplit("-", 1)[1]) > since]


def _latest(parts: list[DataFrame]) -> DataFrame:
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return latest_release(rows)


def merge_releases(releases: DataFrame, out: str) -> None:
    """Add releases to the series stored at ``out``.

    Each call writes a small folder of changes; every ``CHANGES_PER_BASE`` of them are merged with the base into a
    new base.  So readers see few folders however long the stream runs, and nothing they read is rewritten.
    """
    spark = releases.sparkSession
    number, stored = _stored_releases(spark, out)
    if len(stored) > CHANGES_PER_BASE or not stored:
        write_table(_latest([*(read_written(spark, part, "series") for part in stored), releases]), f"{out}/base-{number + 1}", "series")
    else:
        write_table(latest_release(releases), f"{out}/change-{number + 1}", "series")


def current_observations(spark: SparkSession, out: str) -> DataFrame:
    """``series_key, anno, valore, flag, released_at``: the latest release's cell of each series and year."""
    _, stored = _stored_releases(spark, out)
    series = _latest([read_written(spark, part, "series") for part in stored])
    years = year_columns(series, "y")
    cells = unpivot_cells(series, [KEY, "released_at"], [c for c, _ in years], "anno", "cell", labels=[y for _, y in years])
    return cells.select(q(KEY).alias("series_key"), F.col("anno").cast("int"), cell_value("cell").alias("valore"),
                        cell_flag("cell").alias("flag"), "released_at")
