from datetime import datetime

import pytest

from gapstar import jobs
from gapstar.plans import company_years as cy
from gapstar.plans.company import METRICS
from oracle import assert_same


@pytest.mark.parametrize("job, sql", [(jobs.company_star_by_year, cy.COMPANY_STAR_BY_YEAR_SQL),
                                      (jobs.company_history, cy.COMPANY_HISTORY_SQL)])
def test_equal_reference_sql(spark, sf, job, sql):
    assert assert_same(job(spark, sf), sql, sf) > 0


@pytest.fixture
def filings(spark):
    """Made-up filings: name, year, sector, region, first metric, day received, line."""
    rows = [
        (' "Alfa" ', "2019", "Energia ", "Lazio", "10", 1, 1),
        ("Alfa", "2019/20", "Energia", "Lazio", " 12 ", 5, 2),
        ("Alfa\t", "2020", "Energia", "Lazio", "n.d.", 1, 3),
        ("Alfa", "2022", "Banche", "Lazio", "14", 1, 4),
        ("Alfa", "2023", "Energia", None, "15", 1, 5),
        ("Alfa", "2024", "Energia", " ", "16", 1, 6),
        ("Beta", "2020", None, None, "1", 3, 7),
        ("Beta", "2020", None, None, "2", 3, 8),
        ("Beta", " 2021", None, None, "3", 1, 9),
        (None, "2021", None, None, "4", 1, 10),
        ('""', "n.d.", None, None, "5", 1, 11),
        ("Gamma", "2021", "X", "Y", "6", 1, 12),
    ]
    schema = ", ".join(["Aziende_nel_Database string", "Anno_rendicontazione string", "Settore string", "Regioni string",
                        *(f"{m} string" for m in METRICS), "received_at timestamp_ntz", "src_file string", "src_line bigint"])
    table = [(name, year, sector, region, value, *[None] * 12, datetime(2025, 1, day), "f", line)
             for name, year, sector, region, value, day, line in rows]
    return spark.createDataFrame(table[::-1] + table, schema)


def test_current_filings_history_and_rows_set_aside(spark, filings):
    excluded = spark.createDataFrame([("Gamma",)], "nome string")
    cleaned = cy.cleaned_filings(filings, excluded)
    current = cy.current_filings(cleaned)
    years = cy.filing_years(current, spark.createDataFrame([(4, 2022), (1, 2019)], "id_anno long, valore long"))
    facts = {(r.azienda, r.anno, r.valore, r.cod_anno) for r in cy.yearly_facts(current, years).collect()}
    assert facts == {("Alfa", 2019, 12.0, 1), ("Alfa", 2022, 14.0, 4), ("Alfa", 2023, 15.0, 6), ("Alfa", 2024, 16.0, 7),
                     ("Beta", 2020, 2.0, 5)}
    assert sorted(map(tuple, cy.company_history(current).collect()), key=repr) == [
        ("Alfa", "Banche", "Lazio", 2022, 2022), ("Alfa", "Energia", "Lazio", 2019, 2021),
        ("Alfa", "Energia", None, 2023, None), ("Beta", None, None, 2020, None)]
    assert sorted(map(tuple, cy.companies(current).collect())) == [
        ("Alfa", "Energia", None, 2019, 2024), ("Beta", None, None, 2020, 2020)]
    aside = {(r.src_line, r.reason) for r in cy.set_aside(cleaned).collect()}
    assert aside == {(9, "unreadable year"), (10, "no company name"), (11, "no company name")}
