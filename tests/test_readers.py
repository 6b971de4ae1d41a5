"""Cases in which file readers and exporter analyses could lose or change data. All inputs are made up."""

import zipfile

import pytest
from pyspark.sql import functions as F

from tradelake.functions.text import exporter_id_label
from tradelake.operators.components import connected_components
from tradelake.runtime import spread_files
from tradelake.sources.decoded import deliveries_from_files
from tradelake.sources.workbook import decode_workbook, scan_workbooks, workbook_rows, write_sheet_samples

FILES = "file_id long, source_name string, source_path string, content binary, sheet_names array<string>"
MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(path, rows: str) -> bytes:
    """One sheet with the given row elements; styles 1 to 4 are amounts, an amount in red, a date and a duration."""
    formats = ['&quot;USD&quot; #,##0.00', "[Red]#,##0.00", "dd/mm/yyyy", "[h]:mm"]
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{REL}"><sheets><sheet name="S" sheetId="1" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="r1" Target="worksheets/s.xml"/></Relationships>',
        "xl/styles.xml": f"<styleSheet {MAIN}><numFmts>"
        + "".join(f'<numFmt numFmtId="{170 + i}" formatCode="{f}"/>' for i, f in enumerate(formats))
        + '</numFmts><cellXfs><xf numFmtId="0"/>'
        + "".join(f'<xf numFmtId="{170 + i}"/>' for i in range(len(formats)))
        + "</cellXfs></styleSheet>",
        "xl/worksheets/s.xml": f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>",
    }
    with zipfile.ZipFile(path, "w") as book:
        for name, text in parts.items():
            book.writestr(name, text)
    return path.read_bytes()


def test_styled_amounts_dates_and_trailing_blank_rows(tmp_path):
    rows = (
        '<row r="1"><c r="A1" s="1"><v>100</v></c><c r="B1" s="2"><v>5000000</v></c><c r="C1" s="3"><v>45000</v></c></row>'
        '<row r="2"><c r="A2" s="1"/></row><row r="3"><c r="A3"><v>1</v></c></row><row r="4"><c r="A4" s="1"/></row>'
    )
    found = [row[4] for row in decode_workbook("x", workbook(tmp_path / "a.xlsx", rows), True, None) if row[3] is not None]
    assert found == [["100", "5000000", "2023-03-15"], [None], ["1"]]


def test_files_are_read_whole_or_not_at_all(spark, tmp_path):
    long = "x" * 200_000
    broken = '<row r="1"><c r="A1"><v>1</v></c></row><row r="2"><c r="A2" t="s"><v>7</v></c></row>'  # no such shared string
    files = [
        (1, "a.csv", None, f"subpartida|aduana\n\n1|{long}\n\n".encode(), None),
        (2, "b.csv", None, "subpartida\nMuñoz\n".encode("latin-1"), None),
        (3, "c.xlsx", None, workbook(tmp_path / "c.xlsx", broken), None),
    ]
    read = deliveries_from_files(spark.createDataFrame(files, FILES))
    assert [(r.file_id, r.subpartida, r.aduana) for r in read.lines.collect()] == [(1, "1", long)]
    assert {r.file_id: r.sheet_names for r in read.files.collect()} == {1: None, 2: None, 3: None}
    assert {r.file_id for r in read.headers.collect()} == {1}


def test_files_spread_over_partitions(spark):
    files = spark.range(64).withColumnRenamed("id", "file_id").coalesce(1)
    assert spread_files(files).select(F.spark_partition_id()).distinct().count() > 3


def test_a_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links.union(spark.createDataFrame([(900, 900), (901, None)], "a long, b long")), "a", "b").collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(301), 0), 900: 900}


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


@pytest.mark.parametrize(
    ("text", "label"), [("12345678901234567", "12345678901234567"), ("1e20", "1" + "0" * 20), ("900.0", "900"), ("-7", "-7")]
)
def test_large_ids_keep_their_digits(spark, text, label):
    assert spark.createDataFrame([(text,)], "x string").select(exporter_id_label(F.col("x"))).first()[0] == label


def test_a_tiny_number_is_not_zero(spark):
    assert spark.createDataFrame([("1e-20",)], "x string").select(exporter_id_label(F.col("x"))).first()[0] != "0"


def _counted_workbooks(spark, tmp_path, rows: str):
    """Two equal workbooks, and a counter of how often one of them is read."""
    read = spark.sparkContext.accumulator(0)

    def seen(book: tuple) -> tuple:
        read.add(1)
        return book

    content = workbook(tmp_path / "a.xlsx", rows)
    books = spark.sparkContext.parallelize([("a.xlsx", content), ("b.xlsx", content)], 2).map(seen)
    return spark.createDataFrame(books, "path string, content binary"), read


ROWS = '<row r="1"><c r="A1" t="str"><v> Aduana </v></c></row><row r="2"><c r="A2"><v>7</v></c></row>'


def test_a_scan_decodes_each_workbook_once(spark, tmp_path):
    books, read = _counted_workbooks(spark, tmp_path, ROWS)
    found = scan_workbooks(workbook_rows(books)).select("source_name", "row_number", "aduana", "subpartida").collect()
    assert sorted(map(tuple, found)) == [("a.xlsx", 1, "7", None), ("b.xlsx", 1, "7", None)]
    assert read.value == 2


def test_samples_decode_each_workbook_once(spark, tmp_path):
    books, read = _counted_workbooks(spark, tmp_path, ROWS)
    index = write_sheet_samples(books, f"{tmp_path}/samples").collect()
    assert sorted((row.workbook, row.sample_rows) for row in index) == [("a.xlsx", 1), ("b.xlsx", 1)]
    assert read.value == 2


def test_usual_and_unusual_rows_of_a_sheet_keep_their_order(tmp_path):
    rows = (
        '<row r="1"><c r="B1" t="str"><v>a &amp; b</v></c></row><row r="2"><c r="A2" t="inlineStr"><is><t>c</t></is></c></row>'
        '<row r="3"><c r="A3"><v>1.50</v></c><c r="C3" t="b"><v>1</v></c></row><row r="4"><c r="A4"><f>1+1</f><v>2</v></c></row>'
    )
    for text, first in ((rows, "a & b"), (rows.replace("&amp;", "&#38;"), "a & b"), (f"<!-- <row r=\"9\"></row> -->{rows}", "a & b")):
        found = [row[3:5] for row in decode_workbook("x", workbook(tmp_path / "a.xlsx", text), True, None) if row[3] is not None]
        assert found == [(0, [None, first]), (1, ["c"]), (2, ["1.5", None, "TRUE"]), (3, ["2"])]
