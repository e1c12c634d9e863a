"""Source readers: CSV files, spreadsheet workbooks and JDBC tables."""

from __future__ import annotations

import datetime as dt
import os
import uuid
import zipfile
from decimal import Decimal

import pytest
from ledgerline.sources.feeds import read_csv_feed, read_sheet_feed
from ledgerline.sources.tables import SourceError, read_source
from ledgerline.sources.workbook import decode_workbooks, serial_to_datetime

# Made-up CSV export text: quoted commas, stray spaces, empty versus quoted
# empty fields and missing-value tokens.
CSV_PART_1 = (
    "transaction_id,account_id,transaction_date,amount,transaction_type,branch_id\n"
    '1,100,02-03-2024 10:00:00,"1,250.00",Deposit,1\n'
    "2,100,02/03/2024 10:00,NA, Payment ,\n"
    '3,,2024-03-02 08:00:00,"",deposit,2\n'
)
CSV_PART_2 = (
    "transaction_id,account_id,transaction_date,amount,transaction_type,branch_id\n"
    "4,101,31-02-2024,  ,Transfer,1\n"
    "5,101,,1e3,,1\n"
)


def _write(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_feed_reads_text_and_positions(spark, workdir):
    folder = f"{workdir}/csv"
    os.makedirs(folder)
    _write(f"{folder}/part-1.csv", CSV_PART_1)
    _write(f"{folder}/part-2.csv", CSV_PART_2)
    rows = {r["transaction_id"]: r for r in read_csv_feed(spark, folder).collect()}
    assert [rows[i]["line_no"] for i in range(1, 6)] == [1, 2, 3, 4, 5]
    assert rows[1]["amount"] is None and rows[1]["amount_invalid"]
    assert rows[2]["amount"] is None and not rows[2]["amount_invalid"]
    assert rows[2]["transaction_type"] == " Payment "
    assert rows[2]["branch_id"] is None and rows[3]["account_id"] is None
    assert rows[3]["transaction_date"] == dt.date(2024, 3, 2)
    assert rows[4]["date_invalid"] and rows[4]["transaction_date"] is None
    assert not rows[4]["amount_invalid"] and rows[4]["amount"] is None
    assert rows[5]["amount"] == Decimal("1000.00") and not rows[5]["date_invalid"]
    assert rows[5]["transaction_type"] is None


def test_csv_missing_column_or_file_fails(spark, workdir):
    folder = f"{workdir}/narrow"
    os.makedirs(folder)
    _write(f"{folder}/a.csv", "transaction_id,amount\n1,2\n")
    with pytest.raises(SourceError, match="account_id"):
        read_csv_feed(spark, folder)
    with pytest.raises(SourceError):
        read_csv_feed(spark, f"{workdir}/does-not-exist")
    with pytest.raises(SourceError):
        read_source(spark, workdir, "bank_state")


def _sheet_xml(rows: str) -> str:
    return ('<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.'
            'openxmlformats.org/spreadsheetml/2006/main"><sheetData>' + rows +
            "</sheetData></worksheet>")


def _workbook(path: str, sheet_rows: str, date1904: bool = False) -> None:
    """A minimal made-up workbook: data sheet listed first but stored second."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}">{pr}<sheets>'
                   '<sheet name="Data" sheetId="1" r:id="rId7"/>'
                   '<sheet name="Other" sheetId="2" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="ws"/>'
                   '<Relationship Id="rId7" Target="/xl/worksheets/data.xml" Type="ws"/>'
                   "</Relationships>")
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">'
                   "<si><t>transaction_id</t></si><si><t>account_id</t></si>"
                   "<si><t>transaction_date</t></si><si><t>amount</t></si>"
                   "<si><t>transaction_type</t></si><si><t>branch_id</t></si>"
                   "<si><r><t>Depo</t></r><r><t>sit</t></r></si>"
                   '<si><t xml:space="preserve"> 03-03-2024 </t></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{main}"><numFmts>'
                   '<numFmt numFmtId="170" formatCode="&quot;on&quot; dd/mm/yyyy"/></numFmts>'
                   '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/>'
                   '<xf numFmtId="2"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", _sheet_xml(
            '<row r="1"><c r="A1" t="inlineStr"><is><t>not the data</t></is></c></row>'))
        z.writestr("xl/worksheets/data.xml", _sheet_xml(sheet_rows))


HEADER_ROW = ('<row r="1">' + "".join(f'<c r="{c}1" t="s"><v>{i}</v></c>'
                                      for i, c in enumerate("ABCDEF")) + "</row>")


def test_workbooks_decode_and_type(spark, workdir):
    folder = f"{workdir}/books"
    os.makedirs(folder)
    rows = HEADER_ROW + (
        '<row r="2"><c r="A2"><v>9000000000001</v></c><c r="B2"><v>41</v></c>'
        '<c r="C2" t="s"><v>7</v></c><c r="D2" s="3"><v>1234.565</v></c>'
        '<c r="E2" t="s"><v>6</v></c><c r="F2"><v>2</v></c></row>'
        '<row r="5"><c r="A5"><v>2</v></c><c r="C5" s="1"><v>45474</v></c>'
        '<c r="D5"><v>7</v></c><c r="E5" t="inlineStr"><is><t>Transfer</t></is></c></row>'
        '<row r="6"><c r="A6"><v>3</v></c><c r="C6" s="2"><v>45474.5</v></c>'
        '<c r="D6" t="str"><v>12.5</v></c></row>'
        '<row r="7"><c r="A7"><v>4</v></c><c r="C7" t="inlineStr"><is><t>13-13-2024</t>'
        '</is></c></row>')
    _workbook(f"{folder}/a.xlsx", rows)
    _workbook(f"{folder}/b.xlsx", HEADER_ROW + '<row r="9"><c r="A9"><v>5</v></c>'
              '<c r="C9" s="1"><v>1</v></c></row>', date1904=True)
    raw = {(r["path"].rsplit("/", 1)[1], r["row_no"]): r for r in decode_workbooks(
        spark, folder, ["transaction_id", "transaction_date", "amount",
                        "transaction_type"]).collect()}
    assert raw[("a.xlsx", 2)]["transaction_id"] == "9000000000001"
    assert raw[("a.xlsx", 2)]["transaction_type"] == "Deposit"
    assert raw[("a.xlsx", 2)]["transaction_date"] == " 03-03-2024 "
    assert raw[("a.xlsx", 5)]["transaction_date"] == "2024-07-01 00:00:00"
    assert raw[("a.xlsx", 6)]["transaction_date"] == "2024-07-01 12:00:00"
    assert raw[("b.xlsx", 9)]["transaction_date"] == "1904-01-02 00:00:00"
    assert raw[("a.xlsx", 5)]["amount"] == "7"
    typed = {r["row_no"]: r for r in read_sheet_feed(spark, f"{folder}/a.xlsx").collect()}
    assert typed[2]["amount"] == Decimal("1234.57")
    assert typed[2]["transaction_date"] == dt.date(2024, 3, 3)
    assert typed[5]["transaction_date"] == dt.date(2024, 7, 1)
    assert typed[6]["amount"] == Decimal("12.50")
    assert typed[7]["date_invalid"] and typed[7]["transaction_date"] is None
    assert typed[5]["account_id"] is None and typed[5]["branch_id"] is None


def test_date_serials():
    assert serial_to_datetime(1, False) == dt.datetime(1900, 1, 1)
    assert serial_to_datetime(59, False) == dt.datetime(1900, 2, 28)
    assert serial_to_datetime(61, False) == dt.datetime(1900, 3, 1)
    assert serial_to_datetime(45474, False) == dt.datetime(2024, 7, 1)
    assert serial_to_datetime(0, True) == dt.datetime(1904, 1, 1)


@pytest.fixture()
def derby(spark):
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex[:8]};create=true"
    return url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
