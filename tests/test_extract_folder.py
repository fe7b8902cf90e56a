"""Extract folders of workbooks and CSV files, written here from a few lines made up for the tests."""

from __future__ import annotations

import zipfile

import pytest

from emporia import jobs
from emporia.sources.star_store import latest_run

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
CSV = (
    "\ufeffInvoiceNo, StockCode ,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\r\n"
    'A1,10,"a ""red"" mug,\nlarge",2,2011-03-01 10:00:00,2.50,17,Veloria\r\n'
    "A1,11,,1,2011-03-01 10:00:00,1.00,17.0,Veloria\r\n"
)
OTHER_ORDER = "Country,CustomerID,UnitPrice,InvoiceDate,Quantity,Description,StockCode,InvoiceNo,Till\nVeloria,,3,2011-03-02 09:00:00,4,pen,12,A2,7\n"
HEADERS = "StockCode InvoiceNo Description Quantity InvoiceDate UnitPrice CustomerID Country".split()


def text(value: str) -> str:
    return f'<c t="inlineStr"><is><t>{value}</t></is></c>'


def write_workbook(path, headers: list[str]) -> None:
    """One line with number cells; 40603.5 is noon of 2011-03-01, and 2.5499999999999998 is how 2.55 is stored."""
    cells = [text("13"), "<c><v>536365</v></c>", text("lamp"), "<c><v>6</v></c>", "<c><v>40603.5</v></c>",
             "<c><v>2.5499999999999998</v></c>", "<c><v>18</v></c>", text("Norland")]
    rows = f"<row>{''.join(map(text, headers))}</row><row>{''.join(cells)}</row>"
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml", f"<workbook {MAIN}/>")
        book.writestr("xl/_rels/workbook.xml.rels", "<Relationships/>")
        book.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "a.csv").write_text(CSV, encoding="utf-8", newline="")
    (tmp_path / "b.CSV").write_text(OTHER_ORDER)
    write_workbook(tmp_path / "c.xlsx", HEADERS)
    return tmp_path


def test_a_faulty_file_leaves_the_stored_star_as_it_was(spark, folder, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("star"))
    assert jobs.extract_folder_to_star(spark, str(folder), root).first()["raw"] == 4
    before = latest_run(spark, root)
    faults = {"d.csv": b"InvoiceNo,StockCode\nA3,14\n", "e.txt": b"no extract", "f.xlsx": b"no workbook"}
    for name, content in faults.items():
        other = tmp_path_factory.mktemp("faulty")
        (other / "a.csv").write_text(CSV, encoding="utf-8", newline="")
        (other / name).write_bytes(content)
        with pytest.raises(Exception, match=name):
            jobs.extract_folder_to_star(spark, str(other), root)
    with pytest.raises(FileNotFoundError):
        jobs.extract_folder_to_star(spark, str(tmp_path_factory.mktemp("empty")), root)
    assert latest_run(spark, root) == before
