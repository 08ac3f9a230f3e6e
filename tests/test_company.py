from collections import Counter

import pytest

from gapstar.plans import company as co
from gapstar.plans import reports as rp
from gapstar.sources.tables import read_table
from oracle import assert_same


@pytest.fixture(scope="module")
def tables(spark, sf):
    return {t: read_table(spark, sf, t) for t in ("filings_raw", "excluded_names", "year_dim")}


@pytest.fixture(scope="module")
def star(tables):
    raw, ex = tables["filings_raw"], tables["excluded_names"]
    sectors, regions = co.sector_dimension(raw), co.region_dimension(raw)
    entities = co.company_entities(raw, ex, sectors, regions)
    # Reports read the unnumbered facts, as the report jobs do.
    return co.fact_cells(raw, ex, entities), rp.named_companies(entities, sectors, regions)


def test_wide(tables, sf):
    assert_same(co.company_wide(tables["filings_raw"], tables["excluded_names"]), co.COMPANY_WIDE_SQL, sf)


def test_dimensions(tables, sf):
    assert_same(co.company_dimensions(tables["filings_raw"]), co.COMPANY_DIMENSIONS_SQL, sf)


def test_entities(tables, sf):
    assert_same(co.company_entities(tables["filings_raw"], tables["excluded_names"]), co.COMPANY_ENTITIES_SQL, sf)


def test_fact(tables, sf):
    out = co.company_fact(tables["filings_raw"], tables["excluded_names"], tables["year_dim"])
    assert_same(out, co.COMPANY_FACT_SQL, sf)


def test_name_conflicts(tables, sf):
    assert_same(co.company_name_conflicts(tables["filings_raw"], tables["excluded_names"]),
                co.COMPANY_NAME_CONFLICTS_SQL, sf)


def test_invalid_metrics(tables, sf):
    assert_same(co.filings_invalid_metrics(tables["filings_raw"]), co.FILINGS_INVALID_METRICS_SQL, sf)


def test_fact_quality(tables, sf):
    assert_same(co.company_fact_quality(tables["filings_raw"], tables["excluded_names"]),
                co.COMPANY_FACT_QUALITY_SQL, sf)


def test_fact_quality_counts_add_up_and_match_facts(tables):
    """Each metric's four counts cover every kept filing; reported numbers are the unpivoted cells."""
    raw, ex = tables["filings_raw"], tables["excluded_names"]
    quality = co.company_fact_quality(raw, ex).collect()
    kept = co.kept_filings(raw, ex).count()
    assert [r.metric for r in quality] == co.METRICS
    for r in quality:
        assert r.filings == kept
        assert r.reported + r.placeholder + r.invalid + r.missing == kept
    wide = co.company_wide(raw, ex)
    assert [r.reported for r in quality] == [wide.where(wide[m].isNotNull()).count() for m in co.METRICS]


@pytest.mark.parametrize("fn", [
    rp.report_headcount_by_sector, rp.report_board_share, rp.report_manager_share,
    rp.report_pay_disclosure, rp.report_region_average, rp.report_leadership_gap,
])
def test_reports_on_a_sector_list(star, fn):
    """A sector list keeps exactly the rows of those sectors (a null sector is never listed)."""
    fact, companies = star
    names = [r.settore for r in companies.select("settore").distinct().collect() if r.settore is not None]
    picked = sorted(names)[:3]
    whole = fn(fact, companies)
    if "settore" in whole.columns:
        # Sums of doubles may be added in another order, so compare them rounded.
        def rows(df):
            return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())
        assert rows(fn(fact, companies, sectors=picked)) == rows(whole.where(whole.settore.isin(picked)))
    else:
        assert fn(fact, companies, sectors=picked).count() > 0


@pytest.mark.parametrize("fn, sql", [
    (rp.report_headcount_by_sector, rp.REPORT_HEADCOUNT_BY_SECTOR_SQL),
    (rp.report_board_share, rp.REPORT_BOARD_SHARE_SQL),
    (rp.report_manager_share, rp.REPORT_MANAGER_SHARE_SQL),
    (rp.report_pay_disclosure, rp.REPORT_PAY_DISCLOSURE_SQL),
    (rp.report_region_average, rp.REPORT_REGION_AVERAGE_SQL),
    (rp.report_leadership_gap, rp.REPORT_LEADERSHIP_GAP_SQL),
])
def test_reports(star, sf, fn, sql):
    fact, companies = star
    assert_same(fn(fact, companies), sql, sf)


def test_hand_rows(spark):
    """Exclusion keeps null names and near variants; metrics parse strictly."""
    cols = ", ".join(f"{m} string" for m in co.METRICS)
    schema = f"Aziende_nel_Database string, Settore string, Regioni string, {cols}, Note string, src_file string, src_line long"
    blank = [None] * 12
    rows = [
        ("ZETA  ", "Steel", "North", " 120 ", *blank, None, "a.csv", 2),
        ("SKIP ", None, None, "5", *blank, None, "a.csv", 3),
        ("ALFA, BETA", "Banks", "South", "1,5", *blank, None, "a.csv", 4),
        ("SKIP", "Banks", "North", "30", *blank, None, "a.csv", 5),
        (None, "Banks", None, "N.R.", *blank, None, "a.csv", 6),
    ]
    raw = spark.createDataFrame(rows, schema)
    excluded = spark.createDataFrame([("SKIP ",)], "nome string")
    wide = {r[0]: r[1] for r in co.company_wide(raw, excluded).select(co.NAME, co.METRICS[0]).collect()}
    assert wide == {"ZETA  ": 120.0, "ALFA, BETA": None, "SKIP": 30.0, None: None}
    ent = sorted(tuple(r) for r in co.company_entities(raw, excluded).collect())
    # sectors: Banks 1, Steel 2, null 3; regions: North 1, South 2, null 3
    assert ent == [(1, "ZETA  ", 2, 1), (2, "ALFA, BETA", 1, 2), (3, "SKIP", 1, 1), (4, None, 1, 3)]
    years = spark.createDataFrame([(7, 2019)], "id_anno long, valore long")
    fact = sorted(tuple(r) for r in co.company_fact(raw, excluded, years).collect())
    assert fact == [(1, co.METRICS[0], 1, 120.0, 7), (2, co.METRICS[0], 3, 30.0, 7)]


def test_fact_quality_hand_rows(spark):
    """Padded placeholders count as placeholders; decimal commas, percent signs and quotes are invalid."""
    cols = ", ".join(f"{m} string" for m in co.METRICS)
    schema = f"Aziende_nel_Database string, Settore string, Regioni string, {cols}, Note string, src_file string, src_line long"
    rest = [None] * 12
    cells = [" 12 ", " N.R. ", "1,5", "40%", '"7"', None, "", "n.d.", "-3e2", "abc"]
    rows = [(f"C{i}", "S", "R", c, *rest, None, "a.csv", i + 2) for i, c in enumerate(cells)]
    rows.append(("GONE", "S", "R", "5", *rest, None, "a.csv", 99))
    raw = spark.createDataFrame(rows, schema)
    excluded = spark.createDataFrame([("GONE",)], "nome string")
    first = co.company_fact_quality(raw, excluded).where("position = 1").collect()[0]
    assert (first.metric, first.filings) == (co.METRICS[0], 10)
    # numbers: " 12 ", "-3e2"; placeholders: " N.R. ", "", "n.d."; invalid: "1,5", "40%", '"7"', "abc"
    assert (first.reported, first.placeholder, first.invalid, first.missing) == (2, 3, 4, 1)
    second = co.company_fact_quality(raw, excluded).where("position = 2").collect()[0]
    assert (second.reported, second.placeholder, second.invalid, second.missing) == (0, 0, 0, 10)


def test_region_average_on_a_sector_list(spark):
    """The fact threshold counts only the facts of the listed sectors."""
    companies = spark.createDataFrame(
        [(1, "A", "S1", "R1"), (2, "B", "S2", "R1"), (3, "C", "S1", "R1")],
        "cod_azienda long, azienda string, settore string, regione string",
    )
    board = rp.BOARD
    fact = spark.createDataFrame([(board, 1, 10.0), (board, 1, 20.0), (board, 2, 30.0), (board, 3, 40.0)],
                                 "nome string, cod_azienda long, valore double")
    whole = [tuple(r) for r in rp.report_region_average(fact, companies, min_n=3).collect()]
    assert whole == [("R1", "board", 4, 25.0)]
    s1 = [tuple(r) for r in rp.report_region_average(fact, companies, min_n=3, sectors=["S1"]).collect()]
    assert [(a, b, c) for a, b, c, _ in s1] == [("R1", "board", 3)] and abs(s1[0][3] - 70.0 / 3) < 1e-9
    assert rp.report_region_average(fact, companies, min_n=3, sectors=["S2"]).count() == 0


def test_facts_of_a_name_with_many_companies_are_numbered_in_order(spark):
    # made-up filings: one name (and the null name) in several sectors, some filed twice
    lines = [("A", "x", 1), ("A", "y", 2), (None, "x", 3), ("B", "x", 4), (None, "y", 5), ("A", "z", 6), ("A", "x", 7)]
    lines += [lines[1], lines[2], lines[2]]
    metrics = {1: ("1", None), 2: ("2", "20"), 3: ("3", "30"), 4: (None, "40"), 5: ("n.d.", "50"), 6: ("6", None), 7: ("7", "70")}
    rows = [(name, sector, None, *metrics[line], *[None] * 11, "f", line) for name, sector, line in lines]
    columns = [co.NAME, co.SECTOR, co.REGION, *co.METRICS, "src_file"]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns) + ", src_line long")
    excluded, years = spark.createDataFrame([], "nome string"), spark.createDataFrame([(1, 2019)], "id_anno long, valore long")
    # companies by first appearance: A x, A y, null x, B x, null y, A z
    companies = {"A": (1, 2, 6), None: (3, 5), "B": (4,)}
    wanted = sorted((at, line, company, float(metrics[line][at])) for name, _, line in lines for at in (0, 1)
                    if (metrics[line][at] or "n").isdigit() for company in companies[name])
    got = co.company_fact(raw, excluded, years).orderBy("id_report").collect()
    assert [tuple(r) for r in got] == [(i, co.METRICS[at], company, value, 1)
                                       for i, (at, _, company, value) in enumerate(wanted, 1)]
