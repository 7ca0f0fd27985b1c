"""Tests for decoding individual payloads. All emails and corrupt files here are synthetic."""

from __future__ import annotations

from struct import pack

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import legacy_workbook as xls
from tests.support.builders import (
    csv_bytes,
    workbook_bytes,
    workbook_from_xml,
    zip_bytes,
)
from tillfeed.codecs import blocks
from tillfeed.codecs.archive import unpack
from tillfeed.codecs.delimited import read_csv_rows
from tillfeed.codecs.legacy_workbook import read_xls_rows
from tillfeed.codecs.mime import decode_mail
from tillfeed.codecs.store import FileStore, safe_path
from tillfeed.codecs.workbook import Workbook

property_settings = settings(deadline=None, database=None, derandomize=True)
EMPTY_MARKERS = frozenset([""])


@property_settings
@given(
    st.lists(st.lists(st.text('a ,"\r\n\0é'), min_size=1, max_size=4), max_size=5),
    st.sampled_from(["\n", "\r\n"]),
)
def test_csv_records_round_trip(rows, line_end):
    assert list(read_csv_rows(csv_bytes(rows, line_end))) == list(enumerate(rows))


def test_csv_skips_empty_lines_but_counts_empty_records():
    content = b'\xef\xbb\xbf"a"\r\n\r\n,,\n \n\nb\rc,5" tin,"x"y'
    expected = [["a"], ["", "", ""], [" "], ["b\rc", '5" tin', "xy"]]
    assert list(read_csv_rows(content)) == list(enumerate(expected))


def test_csv_has_no_field_size_limit():
    assert list(read_csv_rows(b"x" * 1_000_000)) == [(0, ["x" * 1_000_000])]


@pytest.mark.parametrize("damage", [b'"open', b'a,"open\n', b"caf\xe9"])
def test_corruption_at_end_of_large_file_rejects_all_rows(monkeypatch, damage):
    monkeypatch.setattr(blocks, "HELD_BLOCKS", 1)
    content = csv_bytes([str(n)] for n in range(3_500))
    valid_blocks = list(blocks.read_blocks("csv", content, EMPTY_MARKERS))
    assert [row_idx for block in valid_blocks for row_idx, _ in block.rows] == list(
        range(3_500)
    )
    assert [block.head for block in valid_blocks] == [None] + [
        valid_blocks[0].rows[:50]
    ] * 3
    (block,) = blocks.read_blocks("csv", content + damage, EMPTY_MARKERS)
    assert block.error and not block.rows


@property_settings
@given(
    st.sampled_from(["csv", "xlsx", "xls"]),
    st.integers(0, 2_500),
    st.binary(max_size=8),
)
def test_readers_do_not_raise_on_corrupt_input(file_format, position, noise):
    rows = [["a", "b"], ["1", "2"]]
    content = {
        "csv": csv_bytes(rows),
        "xlsx": workbook_bytes(rows),
        "xls": xls.build_xls_workbook(xls.encode_text_cells(rows)),
    }[file_format]
    corrupted = content[:position] + noise + content[position + len(noise) :]
    assert len(list(blocks.read_blocks(file_format, corrupted, EMPTY_MARKERS))) == 1


@pytest.mark.parametrize("with_links", [True, False])
def test_xlsx_reads_all_cell_types(with_links):
    sheet = """
        <row r="2">
          <c r="B2" t="s"><v>1</v></c>
          <c t="inlineStr"><is><t xml:space="preserve"> in line </t></is></c>
          <c r="AA2"><v>850000000017</v></c>
        </row>
        <row>
          <c s="1"><v>45297.499999</v></c><c s="2"><v>45297</v></c><c s="3"><v>1.50</v></c>
          <c t="str" s="1"><f>A1</f><v>7</v></c><c t="e"><v>#N/A</v></c><c s="1"><v>1e30</v></c>
        </row>"""
    strings = "<si><t>unused</t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>x</t></rPh></si>"
    styles = (
        '<numFmts><numFmt numFmtId="164" formatCode="d/m/yy"/></numFmts>'
        '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
        '<cellXfs><xf/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="4"/></cellXfs>'
    )
    parts = {"sharedStrings": ("sst", strings), "styles": ("styleSheet", styles)}
    workbook = Workbook(workbook_from_xml(sheet, with_links, **parts))
    assert workbook.repaired is not with_links
    assert list(workbook.rows()) == [
        (1, ["", "rich", " in line ", *[""] * 23, "850000000017"]),
        (
            2,
            ["2024-01-06 12:00:00", "2024-01-06 00:00:00", "1.50", "7", "#N/A", "1e30"],
        ),
    ]


def test_xlsx_supports_1904_date_system():
    content = workbook_from_xml(
        '<row><c s="0"><v>1</v></c></row>',
        with_links=False,
        workbook=("workbook", '<workbookPr date1904="1"/>'),
        styles=("styleSheet", '<cellXfs><xf numFmtId="14"/></cellXfs>'),
    )
    assert list(Workbook(content).rows()) == [(0, ["1904-01-02 00:00:00"])]


def test_xls_reads_all_cell_types():
    rich_text = pack("<HBH", 4, 8, 1) + b"rich" + bytes(4)
    strings = xls.record(
        0xFC, pack("<II", 3, 3) + rich_text + pack("<HB", 5, 0) + b"caf\xe9"
    )
    strings += xls.record(0x3C, b"\x01" + "€".encode("utf-16-le"))
    strings += xls.record(0x3C, xls.wide_text("next"))
    rk_int = 7 << 2 | 2
    rk_scaled = -1999 << 2 | 3
    rk_float = 0x3FE00000
    cells = [
        *(xls.record(0xFD, pack("<3HI", 0, n, xls.PLAIN, n)) for n in range(3)),
        xls.record(0x203, pack("<3Hd", 2, 0, xls.PLAIN, 850000000017)),
        xls.record(
            0xBD, pack("<HHHiHiHiH", 2, 2, 0, rk_int, 0, rk_scaled, 0, rk_float, 4)
        ),
        xls.record(0x27E, pack("<3Hi", 3, 0, xls.BUILT_IN_DATE, 45297 << 2 | 2)),
        xls.record(0x06, pack("<3Hd8x", 3, 1, xls.CUSTOM_DATE, 45297.25)),
        xls.record(0x06, pack("<3H6xH8x", 3, 2, xls.PLAIN, 0xFFFF)),
        xls.record(0x207, xls.wide_text("computed")),
    ]
    assert list(read_xls_rows(xls.build_xls_workbook(b"".join(cells), strings))) == [
        (0, ["rich", "café€", "next"]),
        (2, ["850000000017", "", "7", "-19.99", "0.5"]),
        (3, ["2024-01-06 00:00:00", "2024-01-06 06:00:00", "computed"]),
    ]


def test_xls_formats_booleans_errors_and_numbers_without_scientific_notation():
    codes = [(1, 0), (0, 0), (7, 1), (42, 1)]
    cells = [
        *(
            xls.record(0x205, pack("<3HBB", 0, n, xls.PLAIN, *code))
            for n, code in enumerate(codes)
        ),
        xls.record(0x06, pack("<3HBxB3xH8x", 1, 0, xls.PLAIN, 1, 1, 0xFFFF)),
        xls.record(0x06, pack("<3HBxB3xH8x", 1, 1, xls.PLAIN, 2, 23, 0xFFFF)),
        *(
            xls.record(0x203, pack("<3Hd", 2, n, 0, x))
            for n, x in enumerate([5e-5, 1e16, -120.0])
        ),
    ]
    assert list(read_xls_rows(xls.build_xls_workbook(b"".join(cells)))) == [
        (0, ["TRUE", "FALSE", "#DIV/0!", "#N/A"]),
        (1, ["TRUE", "#REF!"]),
        (2, ["0.00005", "10000000000000000", "-120"]),
    ]


def test_xls_supports_multiple_sectors_and_1904_date_system():
    rows = [[f"row {n}", "x" * 20] for n in range(200)]
    date_cell = xls.record(0x203, pack("<3Hd", 200, 0, xls.BUILT_IN_DATE, 0))
    content = xls.build_xls_workbook(
        xls.encode_text_cells(rows) + date_cell, xls.record(0x22, b"\x01\x00")
    )
    assert list(read_xls_rows(content)) == list(
        enumerate([*rows, ["1904-01-01 00:00:00"]])
    )


def test_mail_headers_are_unfolded_and_decoded():
    mail = decode_mail(
        b'FROM: "Reports, Weekly" <A@B.example>\r\nFrom: second@b.example\r\n'
        b"reply-to: Jos\xc3\xa9 \xff<j@b.example>\r\n"
        b"Subject: =?utf-8?Q?Donn=C3=A9es?=\r\n =?iso-8859-1?B?IOk=?= and\r\n\tmore\r\n\r\n"
    )
    assert mail[:3] == (
        '"Reports, Weekly" <A@B.example>',
        "José \N{REPLACEMENT CHARACTER}<j@b.example>",
        "Données é and\tmore",
    )


def test_mime_parts_are_classified_as_body_or_attachment():
    forwarded_mail = b"From: in@side.example\nContent-Disposition: attachment; filename=deep.csv\n\n1"
    parts = [
        b"Content-Type: text/plain\nContent-Disposition: attachment\n\nnameless",
        b"Content-Type: text/html; charset=no-such\n\n<p>\xc3\xa9</p>\r\nend",
        b"Content-Disposition: inline; filename*=utf-8''a%C3%B1o.txt\n\na\r\n\xe9",
        b'Content-Type: text/csv; name="=?utf-8?Q?=C3=A9.csv?="\n'
        b"Content-Transfer-Encoding: base64\n\nMSwy",
        b'Content-Disposition: attachment; filename="empty.csv"\n\n',
        b"Content-Type: message/rfc822\nContent-Disposition: attachment; filename=fw.eml\n\n"
        + forwarded_mail,
    ]
    body = b"".join(b"--cut\n" + part + b"\n" for part in parts) + b"--cut--\n"
    mail = decode_mail(b"Content-Type: multipart/mixed; boundary=cut\n\n" + body)
    assert mail.body == "<p>é</p>\nend"
    assert mail.attachments == (
        ("año.txt", b"a\r\n\xe9"),
        ("é.csv", b"1,2"),
        ("fw.eml", forwarded_mail),
    )


@property_settings
@given(
    st.binary(max_size=30),
    st.sampled_from([b"utf-8", b"utf-7", b"utf-16", b"hex", b"\0"]),
)
def test_arbitrary_bytes_decode_to_valid_unicode(noise, charset):
    header_template = (
        b"Subject: =?%s?q?+2AA-=ff%s?=\nContent-Type: text/plain; charset=%s\n\n"
    )
    mail = decode_mail(header_template % (charset, noise, charset) + b"+2AA-" + noise)
    assert "".join(mail[:4]).encode("utf-8").decode("utf-8") == "".join(mail[:4])


def test_one_corrupt_member_rejects_entire_archive():
    content = zip_bytes([("a.csv", b"sound"), ("b.csv", b"payload")])
    assert [member.file_name for member in unpack("r.Zip", content)] == [
        "a.csv",
        "b.csv",
    ]
    (member,) = unpack("r.zip", content.replace(b"payload", b"damaged"))
    assert member.status == "bad_archive"


def test_file_store_prevents_overwrites_and_path_traversal(tmp_path):
    store = FileStore(tmp_path.as_uri())
    first, second = (
        store.land("alpha", "m1", "pos.csv.gz", data)[0] for data in (b"1", b"2")
    )
    assert (store.read(first), store.read(second)) == (b"1", b"2")
    assert store.land("alpha", "m1", "pos.csv.gz", b"1") == (first, None)
    assert safe_path("..", "../../etc/x", "") == "_/.._.._etc_x/_"
    assert store.read(store.land("alpha", "m1", "é" * 300 + ".csv", b"3")[0]) == b"3"
    assert len([path for path in tmp_path.rglob("*") if path.is_file()]) == 3
