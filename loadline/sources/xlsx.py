"""Read raw cell text from a workbook's first sheet. Styles and formulas are not interpreted."""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions that zipfile, the XML parser and the lookups below raise for an invalid workbook.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_MAX_ROWS = 1_048_576


class FirstSheet:
    """A reusable streaming sheet reader. Only shared strings are kept uncompressed in memory."""

    def __init__(self, content: bytes) -> None:
        self.archive = archive = zipfile.ZipFile(io.BytesIO(content))
        workbook = _related_parts(archive, "")["officeDocument"]
        parts = _related_parts(archive, workbook)
        sheets = [
            _local_attributes(sheet)
            for sheet in _iter_elements(archive, workbook, "sheet")
        ]
        self.part = parts[sheets[0]["id"]]
        self.shared = []
        if "sharedStrings" in parts:
            self.shared = [
                _extract_text(item)
                for item in _iter_elements(archive, parts["sharedStrings"], "si")
            ]

    def rows(self) -> Iterator[tuple[int, dict[int, str]]]:
        """Yield each row's number and its non-empty cells, keyed by column number."""
        row_no = 0
        for row in _iter_elements(self.archive, self.part, "row"):
            row_no = int(row.get("r", row_no + 1))
            if not 1 <= row_no <= _MAX_ROWS:
                raise ValueError(f"A sheet has no row {row_no}")
            yield row_no, _parse_cells(row, self.shared)


def _related_parts(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the paths that a part references, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    paths = {}
    for rel in _iter_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        path = posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        paths[rel.attrib["Id"]] = paths[posixpath.basename(rel.attrib["Type"])] = path
    return paths


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Stream elements with the given tag, detaching parsed elements to limit memory use."""
    with archive.open(part) as stream:
        stack, match_depth = [], 0
        for event, element in ElementTree.iterparse(stream, ("start", "end")):
            is_match = _local_name(element.tag) == tag
            if event == "start":
                stack.append(element)
                match_depth += is_match
                continue
            stack.pop()
            match_depth -= is_match
            if is_match:
                yield element
            if stack and not match_depth:
                stack[-1].remove(element)


def _parse_cells(row: Element, shared_strings: list[str]) -> dict[int, str]:
    cells, column = {}, 0
    for cell in row:
        column = _column_number(cell.get("r", "")) or column + 1
        text = _extract_text(cell)
        if text and cell.get("t") == "s":
            text = shared_strings[int(text)]
        if text:
            cells[column] = text
    return cells


def _extract_text(element: Element) -> str:
    """Return a cell's or string's text across rich-text runs, minus formulas and phonetic hints."""
    tag = _local_name(element.tag)
    if tag in ("v", "t"):
        return element.text or ""
    return "".join(map(_extract_text, element)) if tag in ("c", "is", "si", "r") else ""


def _column_number(reference: str) -> int:
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]


def _local_attributes(element: Element) -> dict[str, str]:
    return {_local_name(name): value for name, value in element.items()}
