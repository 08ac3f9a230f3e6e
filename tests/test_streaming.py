"""Streaming jobs on small deliveries made up for the test, with a stop and restart."""

from datetime import datetime

import pytest
from pyspark.sql import types as T

from gapstar.operators.columns import MissingColumnError
from gapstar.plans import company as co
from gapstar.plans.enrolment import ENROLMENT_ROLES
from gapstar.streaming import facts, ingest

FILING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in co.SOURCE_COLUMNS]
    + [T.StructField("src_file", T.StringType()), T.StructField("src_line", T.LongType()),
       T.StructField("received_at", T.TimestampNTZType())]
)


def filing(name, sector, region, men, line, when):
    return (name, sector, region, men, *[None] * 12, None, "d.csv", line, when)


def deliver(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(folder)


def test_company_facts_survive_restart_and_late_sector(spark, tmp_path):
    base = str(tmp_path)
    excluded = spark.createDataFrame([("SKIP ",)], "nome string")
    years = spark.createDataFrame([(3, 2019)], "id_anno long, valore long")
    deliver(spark, [filing("ACME", "Steel", "North", "10", 2, datetime(2020, 1, 1)),
                    filing("SKIP ", "Steel", "North", "5", 3, datetime(2020, 1, 2))], FILING_SCHEMA, base + "/in/a")
    run = lambda: facts.company_fact_stream(spark, base + "/in/*", FILING_SCHEMA, excluded, years,
                                            base + "/out", base + "/ck")
    first = sorted(tuple(r) for r in run().collect())
    assert first == [(co.METRICS[0], "ACME", "Steel", "North", 10.0, 3)]
    # A late filing of the same name in another sector multiplies the earlier fact.
    deliver(spark, [filing("ACME", "Banks", None, " 7 ", 4, datetime(2019, 1, 1))], FILING_SCHEMA, base + "/in/b")
    second = sorted((tuple(r) for r in run().collect()), key=str)
    assert sorted(second, key=str) == sorted([
        (co.METRICS[0], "ACME", "Steel", "North", 10.0, 3), (co.METRICS[0], "ACME", "Banks", None, 10.0, 3),
        (co.METRICS[0], "ACME", "Steel", "North", 7.0, 3), (co.METRICS[0], "ACME", "Banks", None, 7.0, 3),
    ], key=str)
    # A rerun with nothing new changes nothing.
    assert sorted((tuple(r) for r in run().collect()), key=str) == second


ENROL_SCHEMA = ("ANNO string, AteneoCOD string, AteneoNOME string, DESC_FoET2013 string, Sesso string, ISC long, "
                "src_file string, src_line long, loaded_at timestamp_ntz")


def test_enrolment_totals_restart_without_double_counting(spark, tmp_path):
    base = str(tmp_path)
    t = datetime(2021, 1, 1)
    deliver(spark, [("2020/2021", "0", "TOTALE ATENEI", "Law", "M", 10, "e", 2, t),
                    ("2020/2021", "0", "TOTALE ATENEI", "Law", " f", 20, "e", 3, t),
                    ("2020/2021", "1", "Uni", "Law", "M", 99, "e", 4, t)], ENROL_SCHEMA, base + "/in/a")
    schema = spark.createDataFrame([], ENROL_SCHEMA).schema
    run = lambda: facts.enrolment_fact_stream(spark, base + "/in/*", schema, base + "/out", base + "/ck")
    assert sorted(tuple(r) for r in run().collect()) == [(2020, "Law", 10, 20)]
    deliver(spark, [("2020/21", "0", "TOTALE ATENEI", "Law", "m", 5, "e", 5, t),
                    ("2019", "0", "TOTALE ATENEI", "Arts", "X", 3, "e", 6, t)], ENROL_SCHEMA, base + "/in/b")
    assert sorted(tuple(r) for r in run().collect()) == [(2019, "Arts", 0, 0), (2020, "Law", 15, 20)]
    assert sorted(tuple(r) for r in run().collect()) == [(2019, "Arts", 0, 0), (2020, "Law", 15, 20)]


def test_enrolment_stream_fails_on_unreadable_total_year(spark, tmp_path):
    base = str(tmp_path)
    deliver(spark, [("n.d.", "0", "TOTALE ATENEI", "Law", "M", 1, "e", 2, datetime(2021, 1, 1))],
            ENROL_SCHEMA, base + "/in/a")
    schema = spark.createDataFrame([], ENROL_SCHEMA).schema
    with pytest.raises(Exception):
        facts.enrolment_fact_stream(spark, base + "/in/*", schema, base + "/out", base + "/ck")


SERIES_SCHEMA = ("freq_wstatus_age_unit_geo string, y2019 string, y2020 string, src_file string, src_line long, "
                 "released_at timestamp_ntz")


def test_enrolment_stream_checks_years_of_rows_it_leaves_out(spark, tmp_path):
    base = str(tmp_path)
    schema = spark.createDataFrame([], ENROL_SCHEMA).schema
    deliver(spark, [("n.d.", "0", "TOTALE ATENEI", None, None, 1, "e", 2, datetime(2021, 1, 1))], ENROL_SCHEMA, base + "/in/a")
    with pytest.raises(Exception, match="unreadable academic year"):
        facts.enrolment_fact_stream(spark, base + "/in/*", schema, base + "/out", base + "/ck")


def test_late_release_never_overwrites_newer(spark, tmp_path):
    base = str(tmp_path)
    deliver(spark, [("A,W,Y,PT,XX", "1 b", "2", "r2", 2, datetime(2022, 1, 1))], SERIES_SCHEMA, base + "/in/a")
    schema = spark.createDataFrame([], SERIES_SCHEMA).schema
    run = lambda: facts.indicator_observation_merge(spark, base + "/in/*", schema, base + "/out", base + "/ck")
    assert sorted(tuple(r)[:4] for r in run().collect()) == [("A,W,Y,PT,XX", 2019, 1.0, "b"),
                                                            ("A,W,Y,PT,XX", 2020, 2.0, None)]
    # An older release arrives late; a newer one turns a value into missing.
    deliver(spark, [("A,W,Y,PT,XX", "9", "9", "r1", 2, datetime(2021, 1, 1)),
                    ("A,W,Y,PT,XX", "1.5", ": u", "r3", 2, datetime(2023, 1, 1))], SERIES_SCHEMA, base + "/in/b")
    assert sorted(tuple(r)[:4] for r in run().collect()) == [("A,W,Y,PT,XX", 2019, 1.5, None),
                                                            ("A,W,Y,PT,XX", 2020, None, "u")]


def test_observation_changes_are_merged_from_time_to_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(facts, "CHANGES_PER_BASE", 2)
    out = str(tmp_path / "series")
    for number in range(1, 8):
        rows = [(f"A,W,Y,PT,{area}", f"{number}", ":", "f", number, datetime(2020, number, 1)) for area in ("XX", f"Z{number}")]
        releases = spark.createDataFrame(rows, SERIES_SCHEMA)
        facts.merge_releases(releases, out)
        if number % 3 == 0:
            facts.merge_releases(releases, out)  # replayed after a failure
        assert len(facts._stored_releases(spark, out)[1]) <= 3
    found = {r.series_key[-2:]: r.valore for r in facts.current_observations(spark, out).where("anno = 2019").collect()}
    assert found == {"XX": 7.0, **{f"Z{n}": float(n) for n in range(1, 8)}}


def write_csv(spark, rows, schema, folder, sep, encoding="UTF-8"):
    (spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite")
     .options(header="true", sep=sep, encoding=encoding, quote='"', escape='"', nullValue="", emptyValue='""',
              ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
              timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS")
     .csv(folder))


def test_filings_ingest_keeps_values_and_resumes(spark, tmp_path):
    base = str(tmp_path)
    # Made-up filings with padding, a quoted remark spanning lines and an empty cell.
    rows = [filing(" ACME\t", "Steel ", None, "", 2, datetime(2020, 1, 1, 1, 2, 3, 456789))]
    rows[0] = rows[0][:16] + ('remark; "quoted",\nsecond line',) + rows[0][17:]
    write_csv(spark, rows, FILING_SCHEMA, base + "/in/a", ";")
    out = ingest.filings_ingest(spark, base + "/in/*", base + "/raw", base + "/ck")
    assert [tuple(r) for r in out.collect()] == rows
    write_csv(spark, [filing("B", None, None, "1", 3, datetime(2021, 1, 1))], FILING_SCHEMA, base + "/in/b", ";")
    out = ingest.filings_ingest(spark, base + "/in/*", base + "/raw", base + "/ck")
    assert out.count() == 2


def test_filings_ingest_requires_metric_columns(spark, tmp_path):
    base = str(tmp_path)
    schema = T.StructType([f for f in FILING_SCHEMA.fields if f.name != co.METRICS[3]])
    row = filing("A", None, None, "1", 2, datetime(2020, 1, 1))
    row = row[:6] + row[7:]
    write_csv(spark, [row], schema, base + "/in/a", ";")
    with pytest.raises(MissingColumnError):
        ingest.filings_ingest(spark, base + "/in/*", base + "/raw", base + "/ck")


def test_enrolment_ingest_resolves_aliases(spark, tmp_path):
    base = str(tmp_path)
    schema = ("ANNO string, AteneoNOME string, nome_facolta string, Genere string, num_iscritti long, "
              "src_file string, src_line long, loaded_at timestamp_ntz")
    write_csv(spark, [("2020/2021", "Università", "Law", "F", 4, "e", 2, datetime(2021, 1, 1))], schema,
              base + "/in/a", ";", "ISO-8859-1")
    out = ingest.enrolment_ingest(spark, base + "/in/*", base + "/raw", base + "/ck")
    assert out.columns == ["anno", "ateneo", "facolta", "sesso", "iscritti", "src_file", "src_line", "loaded_at"]
    assert [tuple(r)[:5] for r in out.collect()] == [("2020/2021", "Università", "Law", "F", 4)]


def test_enrolment_ingest_tells_names_apart_by_case(spark, tmp_path):
    (tmp_path / "in").mkdir()
    header = "ANNO;AteneoNOME;DESC_FoET2013;sesso;Sesso;ISC"
    (tmp_path / "in" / "a.csv").write_text(f"{header}\n2020/2021;U;Law;other;F;4\n")
    base = str(tmp_path)
    out = ingest.enrolment_ingest(spark, base + "/in", base + "/raw", base + "/ck")
    wanted = next(c for c in ENROLMENT_ROLES["sesso"] if c in ("sesso", "Sesso"))
    assert [r.sesso for r in out.collect()] == ["F" if wanted == "Sesso" else "other"]


def test_ingest_stores_nothing_when_a_later_file_lacks_a_column(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("ANNO;AteneoNOME;DESC_FoET2013;Sesso;ISC\n2020/2021;U;Law;F;4\n")
    (tmp_path / "in" / "b.csv").write_text("ANNO;AteneoNOME;DESC_FoET2013;ISC\n2020/2021;U;Law;4\n")
    base = str(tmp_path)
    with pytest.raises(Exception):
        ingest.enrolment_ingest(spark, base + "/in", base + "/raw", base + "/ck")
    assert not list((tmp_path / "raw" / "_spark_metadata").glob("[0-9]*"))


def test_enrolment_ingest_fails_without_sex(spark, tmp_path):
    base = str(tmp_path)
    write_csv(spark, [("2020/2021", "U", "Law", 4)], "ANNO string, AteneoNOME string, DESC_FoET2013 string, ISC long",
              base + "/in/a", ";")
    with pytest.raises(MissingColumnError):
        ingest.enrolment_ingest(spark, base + "/in/*", base + "/raw", base + "/ck")


def test_indicator_ingest_checks_header(spark, tmp_path):
    base = str(tmp_path)
    write_csv(spark, [("x", "1")], "series string, y2019 string", base + "/in/a", "\t")
    with pytest.raises(MissingColumnError):
        ingest.indicator_ingest(spark, base + "/in/*", base + "/raw", base + "/ck")
