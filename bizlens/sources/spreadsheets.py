"""Read uploaded spreadsheet files into raw rows, the layout every cleaning job takes:
(upload_id, sheet, row_no, cells array<string>, error).

Files are spread over tasks.  A large text file is first cut into pieces, at line ends outside
quoted cells, and the pieces are spread too.  A workbook's sheets are read row by row, so memory
follows its compressed size and its shared texts, not its rows.  A file or sheet that cannot be
read gives one row whose ``error`` says why, and never stops the others.  Empty cells are null,
numbers stay as their text.  ``row_no`` is the line or the sheet row at which a row begins.
"""

from __future__ import annotations

import codecs
import csv
import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_SCHEMA = "upload_id long, sheet string, row_no long, cells array<string>, error string"
SEPARATORS = ",;\t|"
BYTE_ORDER_MARKS = {codecs.BOM_UTF8: "utf-8-sig", codecs.BOM_UTF16_LE: "utf-16", codecs.BOM_UTF16_BE: "utf-16"}
ROWS_PER_BATCH = 5000

PIECE_CHARS = 32 << 20
FILE_FORMATS = ("csv", "xlsx", "xlsm")


def decode(content: bytes, encoding: str | None) -> str:
    """The text of a file: by its byte order mark, the stated encoding, UTF-8 or a western code
    page, whichever fits first."""
    marked = [name for mark, name in BYTE_ORDER_MARKS.items() if content.startswith(mark)]
    for name in (*marked, encoding, "utf-8", "cp1252"):
        try:
            if name:
                return content.decode(name)
        except (UnicodeDecodeError, LookupError):
            continue
    return content.decode("latin-1")


def find_separator(text: str, lines: int = 50) -> str:
    """The separator that cuts most of the first rows into the same number of cells, two or more."""
    def agreement(separator: str) -> tuple[int, int]:
        rows = islice(csv.reader(io.StringIO(text, newline=""), delimiter=separator), lines)
        widths = Counter(len(row) for row in rows if len(row) > 1)
        return max(((n, width) for width, n in widths.items()), default=(0, 0))
    return max(SEPARATORS, key=agreement)


def csv_rows(text: str, separator: str, first_line: int = 1) -> Iterator[tuple]:
    """(None, number of its first line, cells, None) of every row, blank lines included."""
    csv.field_size_limit((1 << 31) - 1)
    reader, line = csv.reader(io.StringIO(text, newline=""), delimiter=separator), 0
    for row in reader:
        yield None, first_line + line, [cell or None for cell in row], None
        line = reader.line_num


def cut_text(text: str, separator: str, size: int) -> Iterator[tuple[int, str]]:
    """Pieces of about ``size`` characters, each with the number of its first line.  Only line ends
    outside quoted cells are cut, so the pieces hold the same rows as the whole."""
    quoted = re.compile(rf'(?:(?<=[\r\n{re.escape(separator)}])|\A)"[^"]*(?:""[^"]*)*"?')
    start, free, line = 0, 0, 1
    for stop in (edge for match in quoted.finditer(text) for edge in (match.start(), -match.end())):
        if stop < 0:  # a quoted cell ends here
            free = -stop
            continue
        while (end := text.find("\n", max(start + size, free), stop)) >= 0:
            yield line, text[start:end + 1]
            line += _lines(text, start, end + 1)
            start = end + 1
    while (end := text.find("\n", max(start + size, free))) >= 0:
        yield line, text[start:end + 1]
        line += _lines(text, start, end + 1)
        start = end + 1
    if start < len(text):
        yield line, text[start:]


def _lines(text: str, start: int, stop: int) -> int:
    return text.count("\n", start, stop) + text.count("\r", start, stop) - text.count("\r\n", start, stop)


def _column(reference: str) -> int:
    number = 0
    for letter in re.match("[A-Z]+", reference)[0]:
        number = number * 26 + ord(letter) - 64
    return number - 1


def _name(element: ET.Element) -> str:
    """The tag without its namespace: there are two for the same file format."""
    return element.tag.rpartition("}")[2]


def _text(element: ET.Element) -> str:
    """A text in one or more formatted runs, without the reading aids of Asian scripts."""
    return "".join(t.text or "" for part in element if _name(part) != "rPh" for t in part.iter() if _name(t) == "t")


def _elements(book: zipfile.ZipFile, part: str, name: str) -> Iterator[ET.Element]:
    """The elements of one name, each forgotten after its use."""
    with book.open(part) as stream:
        parents = []
        for event, element in ET.iterparse(stream, ("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if _name(element) == name:
                yield element
                if parents:
                    parents[-1].clear()


def _cell(cell: ET.Element, shared: list[str]) -> str | None:
    kind, parts = cell.get("t"), {_name(part): part for part in cell}
    if kind == "inlineStr":
        return _text(parts["is"]) or None if "is" in parts else None
    value = parts["v"].text if "v" in parts else None
    if not value or kind == "e":
        return None
    if kind == "b":
        return "TRUE" if value == "1" else "FALSE"
    if kind == "s":
        return shared[int(value)] or None if int(value) < len(shared) else None
    return value


def workbook_rows(content: bytes) -> Iterator[tuple]:
    """(sheet name, row number, cells, None) of every row of every worksheet, and (sheet name,
    None, None, error) for a damaged sheet, of which no row comes out.  Rows and cells that do not
    state their position follow the one before them.  Formulas give their stored result."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = [_text(item) for item in _elements(book, "xl/sharedStrings.xml", "si")] if "xl/sharedStrings.xml" in book.namelist() else []
        targets = {r.get("Id"): r.get("Target", "") for r in ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
        for sheet in list(_elements_of(book.read("xl/workbook.xml"), "sheet")):
            target = next((targets.get(v, "") for k, v in sheet.items() if k.endswith("}id")), "")
            part = posixpath.normpath(posixpath.join("/xl", target))[1:]
            try:
                with book.open(part) as stream:  # reads all of it, so damage shows before the first row comes out
                    expat.ParserCreate().ParseFile(stream)
            except Exception as problem:
                yield sheet.get("name"), None, None, f"{type(problem).__name__}: {problem}"
                continue
            number = 0
            for row in _elements(book, part, "row"):
                number, cells = int(row.get("r") or number + 1), []
                for cell in row:
                    at = _column(cell.get("r")) if cell.get("r") else len(cells)
                    cells += [None] * (at - len(cells)) + [_cell(cell, shared)]
                yield sheet.get("name"), number, cells, None


def _elements_of(xml: bytes, name: str) -> Iterator[ET.Element]:
    return (element for element in ET.fromstring(xml).iter() if _name(element) == name)


_KINDS = (pa.int64(), pa.string(), pa.int64(), pa.list_(pa.string()), pa.string())


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*part), _KINDS)], names=["upload_id", "sheet", "row_no", "cells", "error"])


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(file: dict) -> Iterator[tuple]:
        if not file["content"]:
            yield file["upload_id"], None, None, None, "file is missing or empty"
            return
        try:
            if file["kind"] == "csv":
                text = decode(file["content"], file["encoding"])
                found = csv_rows(text, file["delimiter"] or find_separator(text))
            else:
                found = workbook_rows(file["content"])
            for row in found:
                yield file["upload_id"], *row
        except Exception as problem:  # whatever is wrong with one upload, the others are still read
            yield file["upload_id"], None, None, None, f"{type(problem).__name__}: {problem}"

    for batch in batches:
        for i in range(batch.num_rows):
            yield from _batches(rows(batch.slice(i, 1).to_pylist()[0]))


def _cut(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                file = batch.slice(i, 1).to_pylist()[0]
                text = decode(file["content"], file["encoding"])
                separator = file["delimiter"] or find_separator(text)
                for line, piece in cut_text(text, separator, size):
                    yield pa.record_batch([pa.array([file["upload_id"]], pa.int64()), pa.array([line], pa.int64()), pa.array([separator]), pa.array([piece])],
                                          names=["upload_id", "line", "separator", "piece"])
    return run


def _parse_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for upload, line, separator, piece in zip(*(column for column in batch.columns)):
            try:
                for rows in _batches((upload.as_py(), *row) for row in csv_rows(piece.as_py(), separator.as_py(), line.as_py())):
                    yield rows
            except csv.Error as problem:
                yield from _batches(iter([(upload.as_py(), None, None, None, f"{type(problem).__name__}: {problem}")]))


def parse_uploads(files: DataFrame, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Raw rows of ``files(upload_id, content, file_format, delimiter, encoding)``.  A null
    delimiter or encoding is found from the content.  Other formats than csv, xlsx and xlsm are
    left to ``upload_load_errors``; a null or empty ``content`` gives an error row.

    Text files of more than ``piece_chars`` bytes are cut and their pieces dealt out."""
    kind = F.lower(F.regexp_replace("file_format", r"^\s+|\s+$", ""))
    files = files.where(kind.isin(*FILE_FORMATS)).select("upload_id", "content", kind.alias("kind"), "delimiter", "encoding")
    large = F.coalesce((F.col("kind") == "csv") & (F.octet_length("content") > piece_chars), F.lit(False))
    pieces = files.where(large).mapInArrow(_cut(piece_chars), "upload_id long, line long, separator string, piece string")
    return files.where(~large).mapInArrow(_parse, RAW_SCHEMA) \
        .union(pieces.repartition("upload_id", "line").mapInArrow(_parse_pieces, RAW_SCHEMA))


def received_files(files: DataFrame) -> DataFrame:
    """``files(file_id, file_name, content)`` as ``parse_uploads`` takes them: the name's ending is
    the format, delimiter and encoding are found."""
    unknown = F.lit(None).cast("string")
    return files.select(F.col("file_id").alias("upload_id"), "content", F.regexp_extract("file_name", r"\.([^.]*)$", 1).alias("file_format"),
                        unknown.alias("delimiter"), unknown.alias("encoding"))


def folder_stream(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """The files of a folder as a stream of ``(file_id, file_name, content)``: each file comes once,
    also over several runs with one checkpoint.  The id is a hash of the path."""
    return spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary") \
        .option("maxFilesPerTrigger", files_per_batch).load(folder) \
        .select(F.xxhash64("path").alias("file_id"), F.regexp_extract("path", "([^/]*)$", 1).alias("file_name"), "content")


def read_uploads(spark: SparkSession, folder: str, uploads: DataFrame) -> DataFrame:
    """Raw rows of the files that ``uploads(upload_id, path, file_format, delimiter, encoding)``
    lists, with paths relative to ``folder``.  A listed file that is missing or
    empty gives an error row."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root).toString()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder) \
        .select(F.col("path").substr(F.lit(len(root) + 2), F.length("path")).alias("path"), "content")
    return parse_uploads(uploads.join(files, "path", "left"))
