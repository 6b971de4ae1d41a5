"""Spreadsheet workbooks (.xlsx) decoded on executors.

A workbook is a zip archive and cannot be split, so each one is decoded
whole by one task, streaming its sheet XML piece by piece and yielding
rows one at a time; Spark then does everything else (header matching,
profiles, samples). Cells come out as text: shared, inline and rich strings,
booleans, cached formula values, and numbers, with integral numbers printed
without a decimal point and date-formatted serials as ``yyyy-MM-dd`` (1900 or
1904 epoch), so the silver parsers read them like the delimited files.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterable, Iterator
from functools import lru_cache
from xml.etree.ElementTree import ParseError, iterparse
from xml.parsers import expat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from tradelake.functions.text import normalise_header
from tradelake.runtime import broadcast_if_small, reliable_checkpoint
from tradelake.schema import RAW_COLUMNS

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number format ids that display dates (ECMA-376 part 1, 18.8.30).
DATE_FORMAT_IDS = frozenset({14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47})
# Parts of a number format that are not date codes: colours and conditions, quoted and escaped text, padding.
_FORMAT_TEXT = re.compile(r'\[(?![hms]+\])[^\]]*\]|"[^"]*"|[\\_*].', re.IGNORECASE)
_DATE_CODE = re.compile(r"[dmyhs]", re.IGNORECASE)

ROW_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("sheet_index", IntegerType()),
        StructField("sheet_name", StringType()),
        StructField("row_number", LongType()),
        StructField("cells", ArrayType(StringType())),
        StructField("error", StringType()),
    ]
)


_PIECE = 1 << 16  # bytes of XML that are parsed at a time


@lru_cache(maxsize=20_000)
def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


# Strings and rows as spreadsheet programs write them most of the time. They are read without the XML parser, which takes
# several times as long; it gets all that looks different.
_USUAL_STRING = re.compile(r'<si><t(?: xml:space="preserve")?>([^<]*)</t></si>')
_USUAL_ROW = re.compile(r'\s*<row r="([0-9]+)"[^<>]*>')
_USUAL_CELL = re.compile(r'<c r="([A-Z]+)[0-9]+"(?: s="([0-9]+)")?(?: t="(s|n|b|str|e)")?(?:/>|><v>([^<]+)</v></c>)')
_CONTROL = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]")
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}


def _is_usual(text: str) -> bool:
    """Whether XML holds no comments, sections, character references, or characters that a parser changes or refuses."""
    references = "&" in text and text.count("&") != sum(map(text.count, _ENTITIES))
    return not (references or "<!" in text or "<?" in text or "]]>" in text or _CONTROL.search(text))


def _plain(text: str) -> str:
    if "&" in text:
        for entity, character in _ENTITIES.items():
            text = text.replace(entity, character)
    return text


def _is_main_utf8(head: bytes) -> bool:
    """Whether a part that begins so is in UTF-8 and its names need no prefix."""
    encoding = re.search(rb"""encoding=["']([^"']*)""", head)
    return f'xmlns="{_MAIN[1:-1]}"'.encode() in head and (encoding is None or encoding[1].lower() == b"utf-8")


def _usual_strings(part: bytes) -> list[str] | None:
    """The shared strings if all of them are in the usual form."""
    begin = part.find(b"<si>")
    if begin < 0 or not _is_main_utf8(part[:begin]) or b"<!" in part[:begin]:
        return None
    text = part[begin:].decode()
    found = _USUAL_STRING.findall(text)
    if text.count("<") != 4 * len(found) + 1 or not text.rstrip().endswith("</sst>") or not _is_usual(text):
        return None
    return [_plain(string) for string in found] if "&" in text else found


def _parser():
    """An XML parser that calls back for each element; names look like those of ElementTree without the first brace."""
    parser = expat.ParserCreate(namespace_separator="}")
    parser.buffer_text = True
    return parser


def _parse(parser, piece: bytes, last: bool = False) -> None:
    try:
        parser.Parse(piece, last)
    except expat.ExpatError as failure:
        raise ParseError(str(failure)) from failure


def _sheets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    rels = {}
    with zf.open("xl/_rels/workbook.xml.rels") as f:
        for _, el in iterparse(f):
            if el.tag == f"{_PKG_REL}Relationship":
                target = el.get("Target", "")
                rels[el.get("Id")] = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    sheets = []
    with zf.open("xl/workbook.xml") as f:
        for _, el in iterparse(f):
            if el.tag == f"{_MAIN}sheet":
                sheets.append((el.get("name"), rels.get(el.get(f"{_DOC_REL}id"), "")))
    return sheets


def _epoch_1904(zf: zipfile.ZipFile) -> bool:
    with zf.open("xl/workbook.xml") as f:
        for _, el in iterparse(f):
            if el.tag == f"{_MAIN}workbookPr":
                return el.get("date1904", "0").lower() in ("1", "true")
    return False


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    part = zf.read("xl/sharedStrings.xml")
    if (usual := _usual_strings(part)) is not None:
        return usual
    item, text = f"{_MAIN[1:]}si", f"{_MAIN[1:]}t"
    strings: list[str] = []
    parts: list[str] = []  # texts of the item so far
    heard: list[str] = []  # characters since the last text began

    def start(tag: str, _: dict) -> None:
        if tag == text:
            heard.clear()
        elif tag == item:
            parts.clear()

    def end(tag: str) -> None:
        if tag == text:
            parts.extend(heard)
        elif tag == item:
            strings.append("".join(parts))

    parser = _parser()
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, heard.append
    _parse(parser, part, True)
    return strings


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in zf.namelist():
        return set()
    custom, styles, in_cell_xfs = {}, [], False
    with zf.open("xl/styles.xml") as f:
        for event, el in iterparse(f, events=("start", "end")):
            if el.tag == f"{_MAIN}cellXfs":
                in_cell_xfs = event == "start"
            elif event == "end" and el.tag == f"{_MAIN}numFmt":
                custom[int(el.get("numFmtId", "0"))] = el.get("formatCode", "")
            elif event == "end" and el.tag == f"{_MAIN}xf" and in_cell_xfs:
                styles.append(int(el.get("numFmtId", "0")))
    dates = set()
    for index, fmt in enumerate(styles):
        if fmt in DATE_FORMAT_IDS or (fmt in custom and _DATE_CODE.search(_FORMAT_TEXT.sub("", custom[fmt]))):
            dates.add(index)
    return dates


def _number_text(raw: str, is_date: bool, epoch_1904: bool) -> str:
    try:
        value = float(raw)
    except ValueError:
        return raw
    if is_date:
        base = dt.datetime(1904, 1, 1) if epoch_1904 else dt.datetime(1899, 12, 30)
        try:
            moment = base + dt.timedelta(days=value)
        except OverflowError:
            return repr(value)
        return moment.strftime("%Y-%m-%d") if moment.time() == dt.time(0) else moment.strftime("%Y-%m-%d %H:%M:%S")
    if value.is_integer() and abs(value) < 1e16:
        return str(int(value))
    return repr(value)


def _row_pieces(f) -> Iterator[tuple[bytes, bool]]:
    """A sheet's XML in pieces, and whether each is a series of whole rows without comments before or in it."""
    rest, inside = b"", None
    while piece := f.read(_PIECE):
        rest += piece
        if inside is None and (begin := rest.find(b"<row ")) >= 0:
            inside = _is_main_utf8(rest[:begin]) and b"<!" not in rest[:begin]
            yield rest[:begin], False
            rest = rest[begin:]
        inside = inside and b"<!" not in rest
        if inside is False:
            yield rest, False
            rest = b""
        elif inside and (end := rest.rfind(b"</row>") + 6) > 5:
            yield rest[:end], True
            rest = rest[end:]
    yield rest, False


def _rows(zf, path, strings, dates, epoch_1904, limit) -> Iterator[tuple[int, list[str | None]]]:
    row_tag, cell_tag, value_tag, text_tag = (f"{_MAIN[1:]}{name}" for name in ("row", "c", "v", "t"))
    ready: list[tuple[int, list[str | None]]] = []  # rows read and not yet passed on
    cells: list[tuple[int, str | None]] = []
    parts: list[str] = []  # inline texts of the cell
    heard: list[str] = []  # characters since the last value or text began
    count, row_attributes, cell, value = 0, {}, {}, None

    def text_of(kind: str, style: str, raw: str) -> str:
        if kind == "s":
            return strings[int(raw)]
        if kind == "b":
            return "TRUE" if raw == "1" else "FALSE"
        if kind in ("str", "e"):
            return raw
        return _number_text(raw, int(style) in dates, epoch_1904)

    def start(tag: str, attributes: dict) -> None:
        nonlocal row_attributes, cell, value
        if tag == cell_tag:
            cell, value = attributes, None
            parts.clear()
        elif tag == value_tag or tag == text_tag:
            heard.clear()
        elif tag == row_tag:
            row_attributes = attributes
            cells.clear()

    def end(tag: str) -> None:
        nonlocal value
        if tag == value_tag:
            if value is None:
                value = "".join(heard)
        elif tag == cell_tag:
            kind, ref = cell.get("t", "n"), cell.get("r")
            if kind == "inlineStr":
                text = "".join(parts)
            else:
                text = text_of(kind, cell.get("s", "0"), value) if value else None
            cells.append((_column_index(ref.rstrip("0123456789")) if ref else len(cells), text))
        elif tag == text_tag:
            parts.extend(heard)
        elif tag == row_tag:
            add_row(int(row_attributes.get("r", count + 1)), cells)

    def add_row(number: int, found: Iterable[tuple[int, str | None]]) -> None:
        nonlocal count
        row: list[str | None] = []
        for index, text in found:
            if index == len(row):
                row.append(text)
                continue
            if index > len(row):
                row.extend([None] * (index + 1 - len(row)))
            row[index] = text
        ready.append((number - 1, row))
        count += 1

    def add_usual_row(xml: str) -> bool:
        head = _USUAL_ROW.match(xml)
        found = _USUAL_CELL.findall(xml, head.end()) if head else []
        if not head or xml.count("<") != 1 + sum([4 if raw else 1 for _, _, _, raw in found]):
            return False
        add_row(
            int(head[1]),
            [
                (_column_index(column), (strings[int(raw)] if kind == "s" else text_of(kind, style or "0", _plain(raw))) if raw else None)
                for column, style, kind, raw in found
            ],
        )
        return True

    parser = _parser()
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, heard.append
    taken, blank = 0, []  # blank rows count only if another row follows
    with zf.open(path) as f:
        for piece, whole_rows in _row_pieces(f):
            failure = None
            try:
                if whole_rows:
                    text = piece.decode()
                    usual = _is_usual(text)
                    for xml in text.split("</row>")[:-1]:
                        if not (usual and add_usual_row(xml)):
                            _parse(parser, f"{xml}</row>".encode())
                else:
                    _parse(parser, piece)
            except Exception as problem:
                failure = problem  # the rows before it come first
            for row in ready:
                taken += 1
                if all(text is None for text in row[1]):
                    blank.append(row)
                else:
                    yield from (*blank, row)
                    blank.clear()
                if limit is not None and taken >= limit:
                    return
            ready.clear()
            if failure:
                raise failure
    _parse(parser, b"", True)


def workbook_sheet_names(content: bytes) -> list[str] | None:
    """Sheet names of a readable workbook in order; None when it cannot be read."""
    try:
        return [name for name, _ in _sheets(zipfile.ZipFile(io.BytesIO(content)))]
    except Exception:
        return None


def decode_workbook(path: str, content: bytes, first_sheet_only: bool, max_rows: int | None) -> Iterator[tuple]:
    """Rows (path, sheet_index, sheet_name, row_number, cells, error) of one workbook.

    Each sheet starts with a row without number and cells, so empty sheets are
    seen too. An unreadable workbook or sheet yields one row with the error.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        sheets = _sheets(zf)
        strings, dates, epoch_1904 = _shared_strings(zf), _date_styles(zf), _epoch_1904(zf)
    except Exception as failure:
        yield (path, None, None, None, None, f"{type(failure).__name__}: {failure}")
        return
    for index, (name, sheet_path) in enumerate(sheets[:1] if first_sheet_only else sheets):
        yield (path, index, name, None, None, None)
        try:
            for row_number, cells in _rows(zf, sheet_path, strings, dates, epoch_1904, max_rows):
                yield (path, index, name, row_number, cells, None)
        except Exception as failure:
            yield (path, index, name, None, None, f"{type(failure).__name__}: {failure}")


def workbook_rows(binary: DataFrame, first_sheet_only: bool = True, max_rows: int | None = None) -> DataFrame:
    """Decode workbooks of a ``binaryFile`` DataFrame (path, content) into rows of cells.

    Each task decodes its workbooks one at a time and yields rows lazily, so
    memory holds one workbook's bytes, not a batch of them.
    """
    spark = binary.sparkSession

    def decode(rows: Iterable) -> Iterator[tuple]:
        for row in rows:
            yield from decode_workbook(row.path, bytes(row.content or b""), first_sheet_only, max_rows)

    return spark.createDataFrame(binary.select("path", "content").rdd.mapPartitions(decode), ROW_SCHEMA, verifySchema=False)


def read_workbooks(spark, folder: str) -> DataFrame:
    """``binaryFile`` listing of the .xlsx files directly in ``folder`` (any case)."""
    files = spark.read.format("binaryFile").load(folder)
    return files.where(F.lower(F.regexp_extract("path", r"[^/]*$", 0)).endswith(".xlsx"))


def scan_workbooks(rows: DataFrame, columns: tuple[str, ...] = RAW_COLUMNS) -> DataFrame:
    """First-sheet rows as text columns named by the normalised header row.

    The header row (the sheet's first row) is matched per workbook; a column
    missing from a workbook is NULL and a repeated header name takes its
    first position. The rows are checkpointed, so each workbook is decoded once. Output: source_name, row_number and ``columns``.
    """
    sheet = reliable_checkpoint(rows.where("error IS NULL AND sheet_index = 0"))
    first = broadcast_if_small(sheet.groupBy("path").agg(F.min("row_number").alias("header_row")))
    headers = sheet.join(first, "path").where(F.col("row_number") == F.col("header_row")).select(
        "path", F.transform("cells", lambda c: normalise_header(c)).alias("names"), "header_row"
    )
    data = sheet.join(broadcast_if_small(headers), "path").where(F.col("row_number") > F.col("header_row"))

    def column(name: str) -> F.Column:
        position = F.array_position("names", F.lit(name))
        return F.when(position > 0, F.try_element_at("cells", position.cast("int"))).alias(name)

    return data.select(
        F.url_decode(F.regexp_extract("path", r"[^/]*$", 0)).alias("source_name"), "row_number", *[column(c) for c in columns]
    )


def sheet_profile(binary: DataFrame, sample_rows: int = 50) -> DataFrame:
    """Per sheet of each workbook: its name and the number of sample rows
    (data rows, at most ``sample_rows``); an unreadable workbook gives one
    row with ``sheets_error`` set and its message."""
    rows = workbook_rows(binary, first_sheet_only=False, max_rows=sample_rows + 1)
    per_sheet = rows.groupBy("path", "sheet_index", "sheet_name").agg(
        F.count("row_number").alias("rows"), F.max("error").alias("error")
    )
    return per_sheet.select(
        F.url_decode(F.regexp_extract("path", r"[^/]*$", 0)).alias("source_name"),
        "sheet_index",
        "sheet_name",
        F.when(F.col("error").isNull(), F.least(F.greatest(F.col("rows") - 1, F.lit(0)), F.lit(sample_rows)))
        .cast("int")
        .alias("sample_rows"),
        F.col("error").isNotNull().cast(BooleanType()).alias("sheets_error"),
        "error",
    )


def _csv_field(c: F.Column) -> F.Column:
    needs_quotes = c.rlike('[,"\\r\\n]')
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(c), F.lit(""))


def write_sheet_samples(binary: DataFrame, dest: str, sample_rows: int = 50) -> DataFrame:
    """Write the header and first ``sample_rows`` data rows of every sheet as CSV text.

    Samples go to ``dest`` (outside bronze), in folders named after the
    workbook and ``sample_<sheet number from 0>_<first 30 characters of the
    sheet name, spaces as _>``. Each workbook is decoded once. Returns the written sample index: workbook, sheet, sample, rows.
    """
    rows = workbook_rows(binary, first_sheet_only=False, max_rows=sample_rows + 1).where("error IS NULL AND row_number IS NOT NULL")
    named = reliable_checkpoint(rows.select(
        F.url_decode(F.regexp_extract("path", r"[^/]*$", 0)).alias("workbook"),
        "sheet_name",
        F.concat_ws("_", F.lit("sample"), "sheet_index", F.replace(F.substring("sheet_name", 1, 30), F.lit(" "), F.lit("_"))).alias("sample"),
        "row_number",
        F.concat_ws(",", F.transform("cells", _csv_field)).alias("value"),
    ))
    named.repartition("workbook", "sample").sortWithinPartitions("workbook", "sample", "row_number").select(
        "workbook", "sample", "value"
    ).write.partitionBy("workbook", "sample").text(dest)
    return named.groupBy("workbook", F.col("sheet_name").alias("sheet"), "sample").agg(
        (F.count(F.lit(1)) - 1).alias("sample_rows")
    )
