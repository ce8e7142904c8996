"""Builders for small xlsx test files. All data is synthetic, and some files are deliberately corrupted."""

from __future__ import annotations

import io
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

from cleansheet.football import TABLES

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Cell styles: 0 general, 1 built-in date, 2 custom date, 3 custom number format containing date pattern letters.
_STYLES = f"""<styleSheet {_MAIN_XMLNS}>
    <numFmts>
        <numFmt numFmtId="164" formatCode="dd/mm/yyyy"/><numFmt numFmtId="165" formatCode='[Red]0 "days"'/>
    </numFmts>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""

Sheets = Mapping[str, Sequence[Sequence]]


@dataclass(frozen=True)
class RawCell:
    """A cell defined by its raw XML attributes and content."""

    attributes: str
    content: str = ""


ERROR_CELL = RawCell('t="e"', "<v>#DIV/0!</v>")
FORMATTED_EMPTY_CELL = RawCell('s="1"')


def build_xlsx(
    sheets: Sheets, shared_strings: bool = True, date1904: bool = False
) -> bytes:
    """Build an xlsx file from ``sheets``. A cell is a string, number, datetime, :class:`RawCell`, or None to omit it."""
    text_elements: list[str] = []

    def render_cell(value, address: str) -> str:
        if isinstance(value, str):
            text_elements.append(f'<t xml:space="preserve">{escape(value)}</t>')
            inline = RawCell('t="inlineStr"', f"<is>{text_elements[-1]}</is>")
            value = (
                RawCell('t="s"', f"<v>{len(text_elements) - 1}</v>")
                if shared_strings
                else inline
            )
        elif isinstance(value, datetime):
            value = RawCell(
                's="1"',
                f"<v>{(value - datetime(1899, 12, 30)) / timedelta(days=1)}</v>",
            )
        elif not isinstance(value, RawCell):
            value = RawCell("", f"<v>{value}</v>")
        return f'<c r="{address}" {value.attributes}>{value.content}</c>'

    def render_row(values: Sequence, row_no: int) -> str:
        cells = (
            render_cell(value, f"{_column_letters(i)}{row_no}")
            for i, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    parts = {}
    for i, rows in enumerate(sheets.values()):
        body = "".join(
            render_row(values, row_no)
            for row_no, values in enumerate(rows, 1)
            if values
        )
        parts[f"worksheets/tab{i}"] = (
            "worksheet",
            f"<worksheet {_MAIN_XMLNS}><sheetData>{body}</sheetData></worksheet>",
        )
    parts["styles"] = ("styles", _STYLES)
    if shared_strings:
        items = "".join(f"<si>{text}</si>" for text in text_elements)
        parts["sharedStrings"] = ("sharedStrings", f"<sst {_MAIN_XMLNS}>{items}</sst>")

    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="link{i}"/>'
        for i, name in enumerate(sheets)
    )
    relationships_xml = "".join(
        f'<Relationship Id="link{i}" Type="{_RELATIONSHIPS_NAMESPACE}/{part_type}" Target="{"" if shared_strings else "/xl/"}{name}.xml"/>'
        for i, (name, (part_type, _)) in enumerate(parts.items())
    )
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        workbook_xml = (
            f'<workbookPr date1904="{int(date1904)}"/><sheets>{sheets_xml}</sheets>'
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{workbook_xml}</workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        for name, (_, xml) in parts.items():
            archive.writestr(f"xl/{name}.xml", xml)
    return buffer.getvalue()


@dataclass(frozen=True)
class Book:
    """A delivered workbook. If ``sheets`` is None, the file is truncated to simulate corruption."""

    workbook_id: int
    league_code: str
    saved_at: datetime
    sheets: Sheets | None
    landed_at: datetime = datetime(2025, 6, 14, 6)

    def as_row(self) -> dict:
        content = (
            build_xlsx({"Teams": []})[:100]
            if self.sheets is None
            else build_xlsx(self.sheets, self.workbook_id % 2 == 0)
        )
        return {
            **vars(self),
            "file_name": f"{self.league_code}/{self.workbook_id}.xlsx",
            "file_bytes": content,
        }


def random_sheets(rng: random.Random) -> dict[str, list[list]]:
    """Generate the sheets of a usable workbook, with shuffled sheet and column order and edge-case cell values."""
    date_values = [
        datetime(1997, 3, 4),
        datetime(2025, 6, 14, 18),
        datetime(2025, 3, 9, 2, 30),
    ]
    date_values += [" 2026-06-30 ", "01/31/2020"]
    missing_values = [None, "", "NA", "NULL", ERROR_CELL, FORMATTED_EMPTY_CELL]

    def random_value(field):
        if rng.random() < 0.08:
            return rng.choice(missing_values)
        if field.type == "string":
            return rng.choice(["France", "france ", "Germany", " Zoë & <co>", 7])
        if field.type in ("int", "bigint"):
            edge_cases = [45.5, "45 min", "+1", " 1", 2**40, date_values[0]]
            integer = rng.choice(
                [1, 2, 3, 4, 5] if field.type == "bigint" else [0, 1, 2, 3, 200, -90]
            )
            return (
                rng.choice(edge_cases)
                if rng.random() < 0.06
                else rng.choice([integer, integer, float(integer), str(integer)])
            )
        return rng.choice(
            date_values if field.date_text else [*date_values, "2026-02-30", 45000]
        )

    sheets = {}
    for spec in rng.sample(TABLES, len(TABLES)):
        fields = [
            field for field in spec.sheet_fields if field.required or rng.random() < 0.8
        ]
        rng.shuffle(fields)
        rows = [
            [random_value(field) for field in fields] + [rng.choice(["note", None])]
            for _ in range(rng.randint(4, 14))
        ]
        rows.insert(2, [])
        sheets[spec.name] = [
            [field.header for field in fields] + ["Remark"],
            *rows,
            [FORMATTED_EMPTY_CELL],
        ]
    return sheets


def make_varied_workbooks(seed: int = 3) -> list[Book]:
    """Build workbooks for several leagues: valid, redelivered, late-arriving, empty, and one for each failure mode."""
    rng = random.Random(seed)
    sheets_a = random_sheets(rng)
    sheets_b = random_sheets(rng)
    players = [["PlayerID", "TeamID", "ContractUntil"], [1, 1, "2026-01-01"]]
    duplicate_header = [
        ["TeamID", "TeamName", "Country", "TeamID"],
        [1, "A", None, 2],
        [None, "B", "C", 3],
    ]
    transfer_to_france = {
        "Teams": [
            ["TeamID", "TeamName", "Country"],
            [1, "Metz", "FRANCE "],
            [2, "Mainz", "Germany"],
        ],
        "Players": players,
        "PlayerTransfers": [
            ["TransferID", "PlayerID", "FromTeamID", "ToTeamID", "TransferDate"],
            [1, 1, 2, 1, datetime(2024, 7, 1, 9)],
        ],
    }
    deliveries = [
        ("north", 1, sheets_a),
        ("north", 2, sheets_a),
        ("north", 3, sheets_b),
        ("north", 4, None),
        ("north", 5, {**sheets_a, "Notes": [["Text"], ["hello"]]}),
        ("south", 4, random_sheets(rng)),
        ("south", 4, random_sheets(rng)),
        ("south", 2, random_sheets(rng)),
        ("east", 1, random_sheets(rng)),
        ("east", 2, {**sheets_b, "Players": [*players, [2, 1, "soon"]]}),
        ("west", 1, {**random_sheets(rng), "Players": [*players, [1, 1, "soon"]]}),
        ("west", 2, {name: rows[:1] for name, rows in sheets_a.items()}),
        (
            "isles",
            1,
            {name: rows for name, rows in sheets_a.items() if name != "Matches"},
        ),
        (
            "isles",
            2,
            {
                **sheets_a,
                "Teams": [["TeamID", "TeamName", "country"], [1, "A", "B"]],
                "Matches": [],
            },
        ),
        ("o'hills/2", 1, {**sheets_b, "Teams": duplicate_header}),
        ("rhine", 1, {**sheets_a, **transfer_to_france}),
    ]
    return [
        Book(n, league, datetime(2025, 6, day), sheets)
        for n, (league, day, sheets) in enumerate(deliveries, 1)
    ]


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )
