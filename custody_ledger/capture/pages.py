"""Extract the text of the fourteen table cells from each page's HTML."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from custody_ledger.functions.markup import extract_all_cells, row_cells
from custody_ledger.functions.text import clean_text
from custody_ledger.schemas import CELL_NAMES

Layout = Mapping[str, tuple[int, int, int]]

# Maps each field to its 1-based (table, row, cell) position on the page.
DEFAULT_LAYOUT: Layout = {
    "inmate_id": (1, 2, 1),
    "name": (1, 2, 2),
    "dob": (1, 2, 3),
    "race": (1, 2, 4),
    "sex": (1, 2, 5),
    "height": (1, 2, 6),
    "weight": (1, 2, 7),
    "booked_date": (2, 2, 1),
    "housing_location": (2, 2, 2),
    "visiting_information": (2, 2, 3),
    "bail": (2, 2, 4),
    "charges": (2, 4, 1),
    "next_court_date": (3, 2, 1),
    "courthouse_location": (3, 2, 2),
}

# Two other layouts the site has served: all fields except charges in one row, and an extra leading cell.
ONE_ROW_LAYOUT: Layout = {
    **{
        name: (1, 2, cell)
        for cell, name in enumerate(
            (name for name in CELL_NAMES if name != "charges"), 1
        )
    },
    "charges": (1, 4, 1),
}
EXTRA_CELL_LAYOUT: Layout = {
    name: (table, row, cell + (table == 1))
    for name, (table, row, cell) in DEFAULT_LAYOUT.items()
}


def repartition_for_parsing(responses: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input has too few partitions to use the available cores.

    HTML compresses well, so even a small file can be expensive to parse. Larger inputs are returned
    unchanged, so their bodies are parsed in the scan stage and never shuffled.
    """
    parallelism = responses.sparkSession.sparkContext.defaultParallelism
    return (
        responses.repartition(parallelism)
        if responses.rdd.getNumPartitions() * 2 <= parallelism
        else responses
    )


def with_cells(
    responses: DataFrame,
    layout: Layout = DEFAULT_LAYOUT,
    wanted: str = "http_status < 400",
    whole_page: bool = False,
) -> DataFrame:
    """Add the fourteen untrimmed cell columns for rows that match the SQL predicate ``wanted``.

    All fourteen are null for other rows and for pages missing any cell. ``inmate_id`` becomes the id parsed
    from the page, which may differ from the requested id; the latter is kept as ``requested_id``. If
    ``whole_page`` is set, also add a ``page`` column with the result of ``extract_all_cells``.
    """
    if (
        set(layout) != set(CELL_NAMES)
        or min(min(position) for position in layout.values()) < 1
    ):
        raise ValueError(
            f"a layout gives a table, row and cell, counted from 1, for each of {CELL_NAMES}"
        )
    row_widths = {(table, row): cell for table, row, cell in sorted(layout.values())}
    positions = [
        (*row, cell)
        for row, width in row_widths.items()
        for cell in range(1, width + 1)
    ]
    html = expr(f"CASE WHEN {wanted} THEN html END")
    row_specs = [(*row, width) for row, width in row_widths.items()]
    pages = repartition_for_parsing(responses).withColumnRenamed(
        "inmate_id", "requested_id"
    )
    if whole_page:
        pages = pages.withColumn("page", extract_all_cells(html, row_specs))
    pages = pages.withColumn(
        "_texts", col("page.row_cells") if whole_page else row_cells(html, row_specs)
    )
    cell_exprs = (
        f"_texts[{positions.index(tuple(layout[name]))}] AS {name}"
        for name in CELL_NAMES
    )
    return pages.selectExpr("*", *cell_exprs).drop("_texts")


def extract_cells(responses: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Return the trimmed cells and a ``complete`` flag for each check that returned a page."""
    pages = with_cells(
        responses.filter("http_status < 400").select("poll_id", "html"),
        layout,
        wanted="true",
    )
    is_complete = expr("inmate_id IS NOT NULL AS complete")
    return pages.select(
        "poll_id", is_complete, *(clean_text(name).alias(name) for name in CELL_NAMES)
    ).distinct()
