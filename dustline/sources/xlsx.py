"""Parse an xlsx file's first sheet into string cell values. Runs on executors, one file at a time."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


def first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each row's number and its non-empty cells keyed by column number. Both are 1-based."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        workbook_part = _find_part_by_type(
            _read_relationships(package, ""), "officeDocument"
        )
        relationships = _read_relationships(package, workbook_part)
        first_sheet = ElementTree.fromstring(package.read(workbook_part)).find(
            "{*}sheets/{*}sheet"
        )
        rel_id = next(
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        strings_part = _find_part_by_type(relationships, "sharedStrings")
        shared_strings = []
        if strings_part in package.namelist():
            string_table = ElementTree.fromstring(package.read(strings_part))
            shared_strings = [
                _extract_text(item) for item in string_table.iterfind("{*}si")
            ]

        row_number = 0
        with package.open(relationships[rel_id][1]) as sheet:
            for _, element in ElementTree.iterparse(sheet):
                if element.tag.endswith("}row"):
                    row_number = int(element.get("r", row_number + 1))
                    yield row_number, _parse_cells(element, shared_strings)
                    element.clear()


def _read_relationships(
    package: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each relationship of ``part``, keyed by relationship ID."""
    folder, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.get("Id"): (
            posixpath.basename(rel.get("Type")),
            posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip("/"),
        )
        for rel in relationships
    }


def _find_part_by_type(
    relationships: dict[str, tuple[str, str]], part_type: str
) -> str | None:
    return next(
        (path for rel_type, path in relationships.values() if rel_type == part_type),
        None,
    )


def _extract_text(item: ElementTree.Element) -> str:
    """Extract plain or rich text, excluding phonetic runs."""
    text_nodes = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    return _unescape_and_strip("".join(node.text or "" for node in text_nodes))


def _unescape_and_strip(text: str) -> str:
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text).strip(
        " \t"
    )


def _parse_cells(row: ElementTree.Element, shared_strings: list[str]) -> dict[int, str]:
    namespace = row.tag.removesuffix("row")
    cells, column = {}, 0
    for cell in row.findall(f"{namespace}c"):
        column = _column_number(cell.get("r", "")) or column + 1
        cell_type = cell.get("t")
        value = cell.findtext(f"{namespace}v")
        if cell_type == "inlineStr":
            value = "".join(map(_extract_text, cell.findall(f"{namespace}is")))
        elif cell_type == "s" and value:
            value = shared_strings[int(value)]
        elif cell_type == "str" and value:
            value = _unescape_and_strip(value)
        if value:
            cells[column] = value
    return cells


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        number = 26 * number + ord(letter) - ord("A") + 1
    return number
