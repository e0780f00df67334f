"""The rows of an ``.xlsx`` workbook's sheets, streamed inside a task."""

import datetime
import functools
import posixpath
import re
import zipfile
from collections.abc import Iterator
from typing import BinaryIO
from xml.etree import ElementTree

Record = list[str | None]

_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
# The built-in number formats that show a date or a time.
_DATE_FORMAT_IDS = {*range(14, 23), *range(45, 48)}
_LITERAL_IN_FORMAT = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')


class Number(str):
    """The stored digits of a numeric cell."""


class DateNumber(Number):
    """Those of a numeric cell that is formatted as a date or time."""


class Workbook:
    """An opened, intact workbook. It holds its shared strings, and no more than a row at a time."""

    def __init__(self, stream: BinaryIO):
        self._archive = zipfile.ZipFile(stream)
        if damaged := self._archive.testzip():
            raise zipfile.BadZipFile(f"{damaged} is damaged")
        book = self._whole("xl/workbook.xml")
        ns = self._ns = book.tag.removesuffix("workbook")
        uses_1904 = any(
            pr.get("date1904") in ("1", "true") for pr in book.iter(f"{ns}workbookPr")
        )
        self._epoch = datetime.datetime(
            *((1904, 1, 1) if uses_1904 else (1899, 12, 30))
        )

        self._parts = {}
        self._shared = []
        self._date_styles = set()
        for link in self._whole("xl/_rels/workbook.xml.rels"):
            part = posixpath.normpath(
                posixpath.join("/xl", link.attrib["Target"])
            ).lstrip("/")
            self._parts[link.attrib["Id"]] = part
            if link.attrib["Type"].endswith("/sharedStrings"):
                self._shared = list(map(self._rich_text, self._elements(part, "si")))
            elif (
                link.attrib["Type"].endswith("/styles")
                and part in self._archive.namelist()
            ):
                self._date_styles = self._find_date_styles(self._whole(part))
        self._tabs = list(book.iter(f"{ns}sheet"))
        self.sheet_names = [tab.get("name") for tab in self._tabs]

    def records(self, place: int) -> Iterator[Record]:
        """The cells of each row of the sheet at that place in tab order."""
        tab = {
            name.rpartition("}")[2]: value for name, value in self._tabs[place].items()
        }
        column_index = functools.cache(_column_index)
        cell_tag = f"{self._ns}c"
        for row in self._elements(self._parts[tab["id"]], "row"):
            record = []
            for cell in row.findall(cell_tag):
                address = cell.get("r")
                index = (
                    column_index(address.rstrip("0123456789"))
                    if address
                    else len(record)
                )
                record += [None] * (index + 1 - len(record))
                record[index] = self._read(cell)
            yield record

    def as_time(self, days: Number) -> str:
        """A count of days as an ISO time, or unchanged (and so junk) if that is no time."""
        try:
            elapsed = datetime.timedelta(seconds=round(float(days) * 86400))
            return (self._epoch + elapsed).isoformat(" ")
        except (OverflowError, ValueError):
            return days

    def _read(self, cell: ElementTree.Element) -> str | None:
        kind = cell.get("t", "n")
        stored = cell.findtext(f"{self._ns}v")
        if kind == "inlineStr":
            return "".join(map(self._rich_text, cell.findall(f"{self._ns}is")))
        if not stored or kind == "e":
            return None
        if kind == "s":
            return self._shared[int(stored)]
        if kind == "n":
            return (
                DateNumber(stored)
                if cell.get("s", "0") in self._date_styles
                else Number(stored)
            )
        if kind == "b":
            return str(stored == "1")
        if kind == "d":
            return stored.replace("T", " ").removesuffix("Z").partition(".")[0]
        return stored

    def _rich_text(self, item: ElementTree.Element) -> str:
        """Text that is stored whole or in styled runs, without its phonetic guides."""
        runs = [item, *item.findall(f"{self._ns}r")]
        text = "".join([run.findtext(f"{self._ns}t", "") for run in runs])
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)

    def _find_date_styles(self, styles: ElementTree.Element) -> set[str]:
        dated = set(map(str, _DATE_FORMAT_IDS))
        for custom in styles.iter(f"{self._ns}numFmt"):
            if re.search(
                "(?i)[dmyhs]", _LITERAL_IN_FORMAT.sub("", custom.get("formatCode", ""))
            ):
                dated.add(custom.get("numFmtId"))
        cell_styles = enumerate(styles.iterfind(f"{self._ns}cellXfs/{self._ns}xf"))
        return {
            str(place) for place, style in cell_styles if style.get("numFmtId") in dated
        }

    def _whole(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _elements(self, part: str, name: str) -> Iterator[ElementTree.Element]:
        tag = self._ns + name
        with self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == tag:
                    yield element
                    element.clear()


def _column_index(letters: str) -> int:
    if not re.fullmatch("[A-Z]{1,3}", letters):
        raise ValueError(f"bad cell address {letters}")
    return (
        functools.reduce(
            lambda index, letter: index * 26 + ord(letter) - 64, letters, 0
        )
        - 1
    )
