"""The spreadsheet file reader on small files written for the tests."""

import io
import zipfile

from bizlens.sources.spreadsheets import csv_rows, cut_text, decode, find_separator, parse_uploads, read_uploads, workbook_rows

SHEET = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows: str, shared: str = "<si><t>Tea</t></si>", other: str | None = None) -> bytes:
    """A workbook with the sheet May, and with the sheet June before it if ``other`` is given."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{SHEET}" xmlns:r="{RELS}"><sheets>{'<sheet name="June" r:id="b"/>' if other else ""}<sheet name="May" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="a" Target="worksheets/one.xml"/><Relationship Id="b" Target="/xl/worksheets/two.xml"/></Relationships>')
        if other:
            z.writestr("xl/worksheets/two.xml", other)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{SHEET}">{shared}</sst>')
        z.writestr("xl/worksheets/one.xml", f'<worksheet xmlns="{SHEET}"><sheetData>{rows}</sheetData></worksheet>')
    return out.getvalue()


def test_files_of_every_kind(spark, tmp_path):
    inner = tmp_path / "2025 may"
    inner.mkdir()
    wide = ",".join(str(i) for i in range(700))
    (inner / "a.csv").write_text(f'Report\n\nname;note\n"x;y";"two\nlines"\n', encoding="utf-8")
    (tmp_path / "a.csv").write_text(wide + "\n")
    (tmp_path / "old.csv").write_bytes("ürün|fiyat\nçay|3\n".encode("utf-16"))
    (tmp_path / "b.xlsx").write_bytes(workbook('<row><c t="s"><v>0</v></c><c><v>2.5</v></c></row><row r="4"><c r="C4"><v>7</v></c><c><v>8</v></c></row>'))
    (tmp_path / "broken.xlsx").write_bytes(b"not a workbook")
    (tmp_path / "empty.csv").write_bytes(b"")
    uploads = [(1, "2025 may/a.csv", "csv"), (2, "a.csv", " CSV "), (3, "old.csv", "csv"), (4, "b.xlsx", "xlsx"),
               (5, "broken.xlsx", "xlsx"), (6, "missing.csv", "csv"), (7, "empty.csv", "csv"), (8, "a.csv", "pdf")]
    listed = spark.createDataFrame([(*u, None, None) for u in uploads], "upload_id long, path string, file_format string, delimiter string, encoding string")
    found = {}
    for r in read_uploads(spark, str(tmp_path), listed).collect():
        found.setdefault(r["upload_id"], []).append((r["sheet"], r["row_no"], r["cells"], r["error"]))
    assert sorted(found[1], key=lambda r: r[1]) == [(None, 1, ["Report"], None), (None, 2, [], None), (None, 3, ["name", "note"], None), (None, 4, ["x;y", "two\nlines"], None)]
    assert found[2] == [(None, 1, wide.split(","), None)]
    assert [r[2] for r in found[3]] == [["ürün", "fiyat"], ["çay", "3"]]
    assert found[4] == [("May", 1, ["Tea", "2.5"], None), ("May", 4, [None, None, "7", "8"], None)]
    assert [r[:3] for r in found[5]] == [(None, None, None)] and found[5][0][3].startswith("BadZipFile")
    assert found[6] == found[7] == [(None, None, None, "file is missing or empty")]
    assert 8 not in found


def test_encoding_and_separator():
    assert decode("çay".encode("cp1254"), "cp1254") == "çay"
    assert decode("café".encode("cp1252"), None) == decode("café".encode(), "no such encoding") == "café"
    assert decode(b"\xef\xbb\xbfdate", "utf-8") == "date"
    assert find_separator("a\tb\n1,5\t2\n") == "\t" and find_separator("only one column\nx\n") == ","


def test_cells_of_every_kind():
    shared = "<si><r><t>Te</t></r><r><t>a</t></r><rPh><t>reading aid</t></rPh></si><si><t/></si>"
    cells = ['t="s"><v>0</v>', 't="s"><v>1</v>', 't="s"><v>99</v>', 't="b"><v>1</v>', 't="e"><v>#N/A</v>', 't="str"><f>A1</f><v>x</v>', '><f>1+1</f><v>2</v>', 't="inlineStr"><is><t>in</t></is>', '>']
    rows = "<row>" + "".join(f"<c {c}</c>" for c in cells) + '</row><row r="7"/>'
    assert list(workbook_rows(workbook(rows, shared))) == [("May", 1, ["Tea", None, None, "TRUE", None, "x", "2", "in", None], None), ("May", 7, [], None)]


def test_damaged_sheets_do_not_stop_the_others():
    """The damage is made for the test."""
    rows = '<row><c t="s"><v>0</v></c></row>'
    found = list(workbook_rows(workbook(rows, other=f'<worksheet xmlns="{SHEET}"><sheetData>{rows * 3}<row><c>')))
    assert [r[:3] for r in found] == [("June", None, None), ("May", 1, ["Tea"])] and found[0][3].startswith("ExpatError")
    whole = workbook(rows, other=f'<worksheet xmlns="{SHEET}"><sheetData>{rows}</sheetData></worksheet>')
    at = whole.index(b"</sheetData>", whole.index(b"xl/worksheets/two.xml"))
    assert [r[0] for r in workbook_rows(whole[:at] + b"?" + whole[at + 1:]) if r[3]] == ["June"]


def test_large_files_are_cut_at_row_ends(spark):
    """One piece or fifty give the same rows, with line breaks, quotes and separators in quoted cells."""
    cells = ['plain', '"two\nlines"', '"a ""quoted"" word\r\n"', '5" pipe', '"x;y"', '', '"open"end"\n"']
    text = "".join(";".join(cells[(i * k) % len(cells)] for k in (1, 2, 3)) + ("\r\n" if i % 3 else "\n") for i in range(400)) + 'last;"\n\nunclosed'
    whole = list(csv_rows(text, ";"))
    for size in (1, 17, 200, len(text) // 50, len(text)):
        pieces = list(cut_text(text, ";", size))
        assert "".join(piece for _, piece in pieces) == text
        assert [row for line, piece in pieces for row in csv_rows(piece, ";", line)] == whole
    files = spark.createDataFrame([(1, text.encode(), "csv", None, None), (2, b"a,b\n", "csv", None, None)], "upload_id long, content binary, file_format string, delimiter string, encoding string")
    one, fifty = (sorted(map(tuple, parse_uploads(files, size).collect()), key=str) for size in (1 << 20, len(text) // 50))
    assert one == fifty and len(one) == len(whole) + 1
