"""Delimited files cut into ranges give the rows that one reader gives, wherever the cuts lie."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from tradelake.schema import RAW_COLUMNS
from tradelake.sources.byte_ranges import ends_quoted, lines_between, records, rows_between
from tradelake.sources.decoded import deliveries_from_files


def _in_ranges(data: bytes, size: int) -> list[list[str]]:
    found, quoted, source = [], False, io.BytesIO(data)
    for start in range(0, len(data), size):
        stop = min(start + size, len(data))
        found += rows_between(source, start, stop, quoted)
        quoted = ends_quoted(lines_between(source, start, stop)[2], quoted)
    assert [number for number, _ in found] == sorted({number for number, _ in found})
    return [cells for _, cells in found]


def test_any_cut_gives_the_same_rows():
    """Texts are made up of the characters that matter; those that one reader refuses are left out."""
    chance, compared = random.Random(5), 0
    for _ in range(6000):
        data = "".join(chance.choices(['"', '""', "|", "\n", "\r\n", "\r", "a", "é", '|"', '"\n'], k=chance.randint(1, 24))).encode()
        try:
            expected = [cells for cells in records(data) if cells]
        except csv.Error:
            continue
        compared += 1
        for size in (1, 3, 7):
            assert _in_ranges(data, size) == expected, (data, size)
    assert compared > 500


@pytest.fixture()
def written(spark, scratch):
    """Reads files (name to bytes) back by ranges of 64 bytes."""

    def read(files: dict[str, bytes]):
        rows = []
        for number, (name, data) in enumerate(files.items()):
            with open(f"{scratch}/{name}", "wb") as out:
                out.write(data)
            rows.append((number, name, f"{scratch}/{name}", None, None))
        schema = "file_id long, source_name string, source_path string, content binary, sheet_names array<string>"
        return deliveries_from_files(spark.createDataFrame(rows, schema), range_bytes=64)

    return read


def test_files_shared_by_tasks(written):
    """A text with line breaks over several ranges, quotes inside texts, a mark of the encoding, and an empty file."""
    descriptions = ["plain", 'a "quoted" word', "line\nbreak|bar", "long\n" * 60, '6" pipe', "ñandú"] * 5
    out = io.StringIO()
    csv.writer(out, delimiter="|", lineterminator="\n").writerows(
        [["descripcion_mercancia", " Numero_Serie "], *[[text, i] for i, text in enumerate(descriptions)]]
    )
    found = written({"a.csv": b"\xef\xbb\xbf" + out.getvalue().encode(), "b.CSV": b'numero_serie|aduana\n1|6" pipe\n2|x\n' * 9, "c.csv": b""})
    rows = found.lines.select("file_id", F.col("numero_serie").alias("n"), "descripcion_mercancia", "aduana").collect()
    assert {int(r.n): r.descripcion_mercancia for r in rows if r.file_id == 0} == dict(enumerate(descriptions))
    assert sorted(r.aduana for r in rows if r.file_id == 1) == ['6" pipe'] * 9 + ["aduana"] * 8 + ["x"] * 9
    assert found.lines.columns == ["file_id", *RAW_COLUMNS] and found.unreadable.count() == 0


def test_a_fault_in_one_range_holds_the_whole_file_back(written):
    lines = b"numero_serie|aduana\n" + b"1|x\n" * 100
    found = written({"open.csv": lines + b'2|"never closed\n' + b"3|y\n" * 50, "latin.csv": lines + "4|Bogotá\n".encode("latin-1"), "good.csv": lines})
    assert {r.file_id for r in found.unreadable.collect()} == {0, 1}
    assert [tuple(r) for r in found.lines.groupBy("file_id").count().collect()] == [(2, 100)]
