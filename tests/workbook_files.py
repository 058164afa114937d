"""Build small XLSX test files that mimic the output of spreadsheet applications."""

import io
import zipfile
from xml.sax.saxutils import escape

from loadline.schemas import PARCEL_HEADERS

HEADER = list(PARCEL_HEADERS.values())

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def sheet_rows(rows: list[list[str | None]]) -> str:
    """Render rows as worksheet XML with inline strings, omitting cells that are None."""

    def render_cell(column: int, row_no: int, text: str) -> str:
        reference = f"{chr(ord('A') + column)}{row_no}"
        return f'<c r="{reference}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'

    def render_cells(row_no: int, row: list[str | None]) -> str:
        return "".join(
            render_cell(n, row_no, text)
            for n, text in enumerate(row)
            if text is not None
        )

    return "".join(
        f'<row r="{n}">{render_cells(n, row)}</row>' for n, row in enumerate(rows, 1)
    )


def workbook(first_sheet: str, shared_strings: str = "") -> bytes:
    """Build a workbook whose first worksheet is sheet2.xml, with dummy data in sheet1.xml."""

    def render_relationships(*targets: tuple[str, str]) -> str:
        relationships = (
            f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets, 1)
        )
        return f"<Relationships>{''.join(relationships)}</Relationships>"

    def render_sheet(rows_xml: str) -> str:
        return f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"

    sheets_xml = (
        '<sheets><sheet sheetId="2" r:id="r2"/><sheet sheetId="1" r:id="r1"/></sheets>'
    )
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{sheets_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": render_sheet(sheet_rows([HEADER, ["decoy"] * 6])),
        "xl/worksheets/sheet2.xml": render_sheet(first_sheet),
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_parcel_workbook(*addresses: str) -> bytes:
    return workbook(
        sheet_rows([HEADER, *(["box", None, None, address] for address in addresses)])
    )
