"""Loading company filings delivery by delivery into a stored star.

The star grows by one folder, ``load-<n>``, for each delivery.  It holds what the delivery adds to each table;
a table is the sum of all complete loads, so nothing stored is ever rewritten and no key changes:

* ``filings`` - the delivered rows;
* ``regione``, ``ateco``, ``aziende`` - members that the star lacked, keyed from its highest key on;
* ``report_dnf`` - facts of the new filings, and of earlier filings for new companies of the same name;
* ``delivery`` - the name and a checksum of the delivery.  It is written last and completes the load.

A load that fails is passed over by readers, and the delivery can be loaded again.  Apart from key values,
every table equals that of a full build over all filings.  Run one load at a time; a second one fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapstar.operators.columns import q, unpivot_present
from gapstar.operators.keys import dimension_sorted, expand_copies, max_key, reserve_keys, sequential_key, source_buckets
from gapstar.plans import company as co
from gapstar.sources.tables import complete_parts, read_written, write_table

_FILING = [*[c for c in co.SOURCE_COLUMNS if c != "Note"], "src_file", "src_line"]

SCHEMAS = {
    "filings": ", ".join(f"`{c}` {'bigint' if c == 'src_line' else 'string'}" for c in _FILING),
    "regione": "id_regione bigint, nome string",
    "ateco": "id_ateco bigint, settore string",
    "aziende": "id_azienda bigint, nome string, cod_ateco bigint, cod_regione bigint",
    "report_dnf": "id_report bigint, nome string, cod_azienda bigint, valore double, cod_anno bigint",
    "delivery": "delivery string, row_count bigint, checksum string",
}


def star_table(spark: SparkSession, star: str, name: str) -> DataFrame:
    """Table ``name`` of the star as of its last complete load; empty before the first one."""
    _, loads = complete_parts(spark, star, "load", "delivery")
    paths = [f"{load}/{name}" for load in loads]
    return spark.read.schema(SCHEMAS[name]).parquet(*paths) if paths else spark.createDataFrame([], SCHEMAS[name])


def _already_loaded(filings: DataFrame, deliveries: DataFrame, delivery: str) -> tuple[bool, DataFrame]:
    """Whether the delivery is in the star, and its record; fails if that was for other rows."""
    rows = F.sum(F.xxhash64(*[q(c) for c in _FILING]).cast("decimal(38,0)")).cast("string")
    record = filings.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(rows, F.lit("0")).alias("checksum"))
    found = record.select(F.lit(delivery).alias("delivery"), "row_count", "checksum").first()
    known = deliveries.where(F.col("delivery") == delivery).first()
    if known and known != found:
        raise ValueError(f"delivery {delivery!r} was loaded before with other rows")
    return known is not None, filings.sparkSession.createDataFrame([found], SCHEMAS["delivery"])


def _new_members(filings: DataFrame, column: str, stored: DataFrame, key: str, value: str) -> DataFrame:
    """Values that the dimension lacks, null included, keyed from its highest key + 1, null last."""
    known = stored.select(F.col(value).alias("__known"))
    new = filings.select(q(column)).distinct().join(known, q(column).eqNullSafe(F.col("__known")), "left_anti")
    ranked = dimension_sorted(new, column, "__rank", value)
    return ranked.select((max_key(stored, key) + F.col("__rank")).alias(key), value)


def _new_companies(filings: DataFrame, excluded: DataFrame, stored: DataFrame, sectors: DataFrame,
                   regions: DataFrame) -> DataFrame:
    """Companies that the star lacks, keyed by first appearance in the delivery."""
    delivered = co.company_entities(filings, excluded, sectors, regions)
    known = stored.select(F.col("nome").alias("__nome"), F.col("cod_ateco").alias("__s"), F.col("cod_regione").alias("__r"))
    same = F.col("nome").eqNullSafe(F.col("__nome")) & (F.col("cod_ateco") == F.col("__s")) & (F.col("cod_regione") == F.col("__r"))
    ranked = sequential_key(delivered.join(known, same, "left_anti"), order=["id_azienda"], key="__rank",
                            buckets=[F.shiftright("id_azienda", 18)], collapse_copies=False)
    return ranked.select((max_key(stored, "id_azienda") + F.col("__rank")).alias("id_azienda"), "nome", "cod_ateco", "cod_regione")


def load_delivery(spark: SparkSession, filings: DataFrame, excluded: DataFrame, year_dim: DataFrame, star: str,
                  delivery: str) -> bool:
    """Add the filings of one delivery to the star stored at ``star``; False if they are in it already.

    ``delivery`` names the delivery.  Loading other rows under a name that is taken fails, and nothing is
    written.
    """
    before = {name: star_table(spark, star, name) for name in SCHEMAS}
    loaded, record = _already_loaded(filings, before["delivery"], delivery)
    if loaded:
        return False
    number, _ = complete_parts(spark, star, "load", "delivery")
    out = f"{star}/load-{number + 1}"

    def add(name: str, rows: DataFrame) -> DataFrame:
        write_table(rows, out, name)
        return read_written(spark, out, name)

    new = add("filings", filings.select(*[q(c) for c in _FILING]))
    regions = before["regione"].unionByName(
        add("regione", _new_members(new, co.REGION, before["regione"], "id_regione", "nome")))
    sectors = before["ateco"].unionByName(
        add("ateco", _new_members(new, co.SECTOR, before["ateco"], "id_ateco", "settore")))
    companies = add("aziende", _new_companies(new, excluded, before["aziende"], sectors, regions))
    # Few earlier filings share a name with a new company; only these are cleaned again.
    renewed = before["filings"].join(companies.select(F.col("nome").alias("__new")), q(co.NAME).eqNullSafe(F.col("__new")), "left_semi")
    held = co.held_filings(new, excluded, before["aziende"].unionByName(companies), copies="__copies").unionByName(
        co.held_filings(renewed, excluded, companies, copies="__copies"))
    reported = [F.when(q(m).isNotNull(), F.col("__copies")).otherwise(0) for m in co.METRICS]
    numbered = reserve_keys(held, reported, order=["src_file", "src_line", "cod_azienda"], buckets=source_buckets(), key="__keys")
    facts = unpivot_present(numbered, ["cod_azienda", "__keys", "__copies"], co.METRICS, "nome", "valore", "__pos")
    ranked = expand_copies(facts.withColumn("__rank", F.get("__keys", F.col("__pos") - 1)), "__rank", "__copies")
    add("report_dnf", ranked.select(
        (max_key(before["report_dnf"], "id_report") + F.col("__rank")).alias("id_report"), "nome", "cod_azienda", "valore",
        co.report_year_key(year_dim).alias("cod_anno")))
    add("delivery", record)
    return True
