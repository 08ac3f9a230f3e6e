"""A star loaded delivery by delivery, against a full build."""

from collections import Counter

import pytest

from gapstar.plans import company as co
from gapstar.plans import company_load as cl
from gapstar.plans.company import METRICS


@pytest.fixture
def inputs(spark):
    """Made-up filings in three deliveries: new companies of known names, nulls, copies, an excluded name."""
    rows = [
        (1, "Alfa", "Energia", "Lazio", "10", 1), (1, "Beta ", None, "Umbria", "n.d.", 2), (1, None, "Banche", None, "3", 3),
        (1, "Alfa", "Energia", "Lazio", "10", 1), (2, "Alfa", "Acqua", "Lazio", "11", 4), (2, "Beta ", None, "Umbria", "12", 5),
        (2, None, None, None, "5", 6), (3, "Gamma", "Acqua", "Abruzzo", "1", 7), (3, "Alfa", "Energia", "Lazio", "13", 8),
        (3, "Scarto", "Tessile", "Molise", "9", 9),
    ]
    schema = ", ".join(["delivery int", f"{co.NAME} string", "Settore string", "Regioni string",
                        *(f"{m} string" for m in METRICS), "Note string", "src_file string", "src_line bigint"])
    table = [(d, name, sector, region, value, *[None] * 13, "f", line) for d, name, sector, region, value, line in rows]
    return (spark.createDataFrame(table, schema), spark.createDataFrame([("Scarto",)], "nome string"),
            spark.createDataFrame([(7, 2019)], "id_anno long, valore long"))


def resolved(companies, sectors, regions, facts):
    """Companies and facts with their keys replaced by what they stand for."""
    sector = {r.id_ateco: r.settore for r in sectors.collect()}
    region = {r.id_regione: r.nome for r in regions.collect()}
    company = {r.id_azienda: (r.nome, sector[r.cod_ateco], region[r.cod_regione]) for r in companies.collect()}
    return company, Counter((r.nome, company[r.cod_azienda], r.valore, r.cod_anno) for r in facts.collect())


def test_loads_add_up_to_a_full_build(spark, inputs, tmp_path):
    filings, excluded, years = inputs
    star, keys = str(tmp_path / "star"), {}
    for delivery in (1, 2, 3):
        part = filings.where(f"delivery = {delivery}")
        assert cl.load_delivery(spark, part, excluded, years, star, str(delivery))
        now = {tuple(r)[1:]: r.id_azienda for r in cl.star_table(spark, star, "aziende").collect()}
        assert keys.items() <= now.items() and sorted(now.values()) == list(range(1, len(now) + 1))
        keys = now
    before = {name: sorted(map(tuple, cl.star_table(spark, star, name).collect()), key=repr) for name in cl.SCHEMAS}
    assert not cl.load_delivery(spark, filings.where("delivery = 2"), excluded, years, star, "2")
    with pytest.raises(ValueError, match="other rows"):
        cl.load_delivery(spark, filings.where("delivery = 3"), excluded, years, star, "2")
    (tmp_path / "star" / "load-4" / "aziende").mkdir(parents=True)  # what a failed load may leave
    assert before == {name: sorted(map(tuple, cl.star_table(spark, star, name).collect()), key=repr) for name in cl.SCHEMAS}
    assert [r[0] for r in before["report_dnf"]] and sorted(r[0] for r in before["report_dnf"]) == list(
        range(1, len(before["report_dnf"]) + 1))
    assert [r[1] for r in sorted(before["regione"])] == ["Lazio", "Umbria", None, "Abruzzo", "Molise"]
    loaded = resolved(*(cl.star_table(spark, star, name) for name in ("aziende", "ateco", "regione", "report_dnf")))
    full = resolved(co.company_entities(filings, excluded), co.sector_dimension(filings), co.region_dimension(filings),
                    co.company_fact(filings, excluded, years))
    assert Counter(loaded[0].values()) == Counter(full[0].values()) and loaded[1] == full[1]
