"""Files with the sources' own headers, and exports under the names an import expects."""

import pytest

from gapstar.operators.columns import MissingColumnError
from gapstar.plans import delivered
from gapstar.sources.delivered import HeaderError


def filing(folder, name, header, *rows):
    path = folder / name
    path.write_text("\n".join([";".join(header), *(";".join(row) for row in rows)]) + "\n", encoding="utf-8")
    return path


def test_filings_from_files_with_columns_in_any_order(spark, tmp_path):
    header = list(delivered.FILING_HEADERS)  # made-up cells below
    assert "Donne_nel_CdA_(%)" in header
    cells = ['" Alfa;\n""b"" "', "", "Lazio", *(str(i) for i in range(13)), "note"]
    filing(tmp_path, "b.csv", header, cells, cells, ["Beta", *cells[1:]], cells)
    filing(tmp_path, "a.csv", [f' "{h}" ' if i else f'"{h}"' for i, h in enumerate(header[::-1])] + ["extra"],
           [*cells[::-1], "left out"])
    rows = sorted(delivered.delivered_filings(spark, str(tmp_path)).collect(), key=lambda r: (r.src_file, r.src_line))
    assert [(r.src_file, r.src_line, r.Aziende_nel_Database, r.Settore, r.N_uomini_dipendenti) for r in rows] == [
        ("a.csv", 2, ' Alfa;\n"b" ', None, "0"), ("b.csv", 2, ' Alfa;\n"b" ', None, "0"), ("b.csv", 2, ' Alfa;\n"b" ', None, "0"),
        ("b.csv", 4, "Beta", None, "0"), ("b.csv", 5, ' Alfa;\n"b" ', None, "0")]
    filing(tmp_path, "c.csv", header[1:], cells[1:])
    with pytest.raises(HeaderError, match="Aziende_nel_Database"):
        delivered.delivered_filings(spark, str(tmp_path))


def test_series_headers_are_checked(spark, tmp_path):
    key = "freq,wstatus,age,unit,geo\\TIME_PERIOD"
    (tmp_path / "s.tsv").write_bytes(f"{key}\t2009 \tremark\t2010\r\nA,B,C,D,\xe9\t1 b\tx\t: \r\n".encode("latin-1"))
    row, = delivered.delivered_series(spark, str(tmp_path)).collect()
    assert tuple(row) == ("A,B,C,D,é", "1 b", ": ", "s.tsv", 2)
    (tmp_path / "t.tsv").write_text(f"{key}\tremark\r\nA,B,C,D,E\tx\r\n")
    with pytest.raises(MissingColumnError):
        delivered.delivered_series(spark, str(tmp_path))
