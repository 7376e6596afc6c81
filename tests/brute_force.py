"""Slow, plain versions of the page reader and the load, one row at a time, to compare the jobs with.

They share no code with the library: pages go through the standard library's HTML parser into a tree.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from contextlib import suppress
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser
from math import inf
from xml.etree.ElementTree import Element, SubElement

from custody_ledger import schemas
from custody_ledger.schemas import CELL_NAMES, IDENTITY_COLUMNS, STORE_TABLES, Table

HISTORY_LABELS = dict(
    zip(schemas.HISTORY_TABLES, ("bond", "charges", "court", "housing", "visitation"))
)


class _HtmlTreeParser(HTMLParser):
    def __init__(self, html: str | None):
        super().__init__()
        self.root = Element("root")
        self.path = [self.root]
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        for sibling in {
            "td": ("td", "th"),
            "th": ("td", "th"),
            "tr": ("td", "th", "tr"),
        }.get(tag, ()):
            self.handle_endtag(sibling)
        if tag not in ("br", "meta", "link", "input", "hr", "img"):
            number = len(self.path[-1].findall(tag)) + 1
            self.path.append(SubElement(self.path[-1], tag, number=str(number)))

    def handle_endtag(self, tag):
        for depth, element in reversed(list(enumerate(self.path))):
            if element.tag == tag:
                del self.path[depth:]
            if element.tag in (tag, "table"):
                return

    def handle_data(self, data):
        SubElement(self.path[-1], "text").text = data


def parse_cells(html: str | None) -> dict[str, str] | None:
    root, texts = _HtmlTreeParser(html).root, []
    for table, row, width in ((1, 2, 7), (2, 2, 4), (2, 4, 1), (3, 2, 2)):
        found = set(root.findall(f".//table[@number='{table}']/tr[@number='{row}']/td"))
        texts += [
            "".join(cell.itertext()).strip()
            for cell in root.iter("td")
            if cell in found
        ][:width]
    return dict(zip(CELL_NAMES, texts)) if len(texts) == len(CELL_NAMES) else None


def get_layout_signature(html: str | None) -> str:
    return "|".join(
        table.get("number")
        + ":"
        + ",".join(str(len(row.findall("td"))) for row in table.findall("tr"))
        for table in _HtmlTreeParser(html).root.iter("table")
    )


def _parse_date(text: str) -> date | None:
    if parts := re.fullmatch(r"(\d\d?)/(\d\d?)/(\d{4})", text, re.ASCII):
        with suppress(ValueError):
            return date(int(parts[3]), int(parts[1]), int(parts[2]))
    return None


def _tokenize(text: str) -> list[str]:
    return list(
        dict.fromkeys(
            filter(
                None,
                (piece.strip(" ,") for piece in re.findall("[^\t\n\r\xa0]+", text)),
            )
        )
    )


def parse_record(row: Mapping) -> dict | str:
    """A present response's typed record, or the name of its first fault."""
    cells = parse_cells(row["html"])
    if cells is None:
        return "cells"
    number = cells["bail"].replace(",", "")
    is_amount = (
        re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", number, re.ASCII)
        and abs(Decimal(number)) < 10**16
    )
    is_weight = (
        re.fullmatch(r"[+-]?\d+", cells["weight"], re.ASCII)
        and -(2**31) <= int(cells["weight"]) < 2**31
    )
    sound = {
        "dob": _parse_date(cells["dob"]),
        "booked_date": _parse_date(cells["booked_date"]),
        "next_court_date": _parse_date(cells["next_court_date"])
        or not cells["next_court_date"],
        "height": re.fullmatch(r"\d{2,3}", cells["height"][:3], re.ASCII),
        "bail": is_amount or cells["bail"] == "*NO BOND*",
        "weight": is_weight or row["origin"] != "intake",
    }
    if faults := [name for name, passed in sound.items() if not passed]:
        return faults[0]
    statute, description, *_ = [*_tokenize(cells["charges"]), None, None]
    return cells | {
        "date_of_birth": sound["dob"],
        "booked_date": sound["booked_date"],
        "next_court_date": _parse_date(cells["next_court_date"]),
        "height": 12 * int(sound["height"][0][0]) + int(sound["height"][0][1:]),
        "weight": int(cells["weight"]) if is_weight else None,
        "bail_amount": (
            Decimal(number).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if is_amount
            else None
        ),
        "bail_status": None if is_amount else cells["bail"],
        "statute": statute,
        "description": description,
        **{
            name: " ".join(_tokenize(cells[name]))
            for name in ("visiting_information", "courthouse_location")
        },
    }


def deduplicate_and_sort(responses: Iterable[Mapping]) -> list[Mapping]:
    return [
        row for _, row in sorted({row["poll_id"]: row for row in responses}.items())
    ]


def is_present(row: Mapping) -> bool:
    return row["http_status"] is not None and row["http_status"] < 400


def _get_history_values(record: Mapping) -> dict[Table, tuple]:
    """The values that a record offers to each history."""
    visiting = record["visiting_information"]
    offers = {
        schemas.BOND: (
            record["bail_amount"] or record["bail_status"],
            record["bail_amount"],
            record["bail_status"],
        ),
        schemas.CHARGES: (record["statute"], record["statute"], record["description"]),
        schemas.COURT: (
            record["next_court_date"],
            record["next_court_date"],
            record["courthouse_location"],
        ),
        schemas.HOUSING: (record["housing_location"], record["housing_location"]),
        schemas.VISITATION: (not visiting.startswith("Call for Visit Info"), visiting),
    }
    return {
        table: tuple(values) for table, (speaks, *values) in offers.items() if speaks
    }


def load(
    responses: Iterable[Mapping], given: Mapping[Table, list[tuple]] | None = None
) -> dict[Table, list[tuple]]:
    """The rows that the responses add to each of the seven tables, which hold the rows ``given``."""
    given = defaultdict(list, given or {})
    horizon = max(
        (row[0] for table in STORE_TABLES[1:] for row in given[table]), default=-inf
    )
    registered = {row[0] for row in given[schemas.INMATE]}
    known = defaultdict(list)
    for table in HISTORY_LABELS:
        for _, inmate_id, *values in sorted(given[table], key=lambda row: row[0]):
            known[table, inmate_id].append(tuple(values))

    added = {table: [] for table in STORE_TABLES}
    for row in deduplicate_and_sort(responses):
        if row["poll_id"] <= horizon or row["origin"] not in ("intake", "recheck"):
            continue
        if row["origin"] == "recheck" and (
            is_present(row) or row["http_status"] == 500
        ):
            status = 200 if is_present(row) else 500
            added[schemas.POLL].append(
                (row["poll_id"], row["inmate_id"], status, row["checked"])
            )
        record = parse_record(row) if is_present(row) else "no page"
        if isinstance(record, str):
            continue
        shown = record["inmate_id"]
        if row["origin"] == "intake":
            added[schemas.POLL].append((row["poll_id"], shown, 200, row["checked"]))
            if shown not in registered:
                registered.add(shown)
                added[schemas.INMATE].append(
                    (
                        shown,
                        *(record[name] for name in IDENTITY_COLUMNS),
                        row["checked"],
                    )
                )
        for table, values in _get_history_values(record).items():
            compared = 1 if table is schemas.CHARGES else len(values)
            rivals = (
                known[table, shown]
                if table is schemas.COURT
                else known[table, shown][-1:]
            )
            if all(rival[:compared] != values[:compared] for rival in rivals):
                known[table, shown].append(values)
                added[table].append((row["poll_id"], shown, *values))
    return added
