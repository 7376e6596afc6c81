"""Definitions of the five histories and the common schema used to process them together.

An *entry* is a row of any history in this schema: its ``history`` label, ``poll_id``, ``inmate_id`` and
the four value columns below, of which each history uses one or two. The common schema lets all five
histories be processed in a single shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from custody_ledger import schemas
from custody_ledger.functions.fields import VISIT_PLACEHOLDER
from custody_ledger.functions.sql import union_all
from custody_ledger.schemas import MONEY_TYPE, Table
from custody_ledger.sources.tables import TableSource

ENTRY_VALUES = {
    "value": "string",
    "description": "string",
    "amount": MONEY_TYPE,
    "date": "date",
}
ENTRY_COLUMNS = {
    "history": "string",
    "poll_id": "bigint",
    "inmate_id": "string",
    **ENTRY_VALUES,
}


def _entry_value_exprs(source_exprs: Mapping[str, str]) -> list[str]:
    return [
        f"CAST({source_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in ENTRY_VALUES.items()
    ]


@dataclass(frozen=True, eq=False)
class History:
    """A booking attribute whose changes are tracked.

    ``gate`` is a SQL predicate that is true when a typed record has a usable value for the attribute; the
    site intermittently returns blank fields, and a blank never clears a value. ``from_record`` and
    ``from_table`` map each entry value to its source in a record and in the stored table, respectively.
    """

    label: str
    table: Table
    gate: str
    from_record: Mapping[str, str]
    from_table: Mapping[str, str]

    @property
    def observation(self) -> str:
        """SQL expression for a record's entry values as a struct, or null if the record fails ``gate``."""
        return f"CASE WHEN {self.gate} THEN struct({', '.join(_entry_value_exprs(self.from_record))}) END"

    def entries(self, table_df: DataFrame) -> DataFrame:
        """Convert rows of the stored table to the common entry schema."""
        return table_df.selectExpr(
            f"'{self.label}' AS history",
            "poll_id",
            "inmate_id",
            *_entry_value_exprs(self.from_table),
        )

    def rows(self, entries_df: DataFrame) -> DataFrame:
        """Filter ``entries_df`` to this history and convert it to the stored table's schema."""
        value_exprs = (
            f"{name} AS {column}" for name, column in self.from_table.items()
        )
        return entries_df.filter(f"history = '{self.label}'").selectExpr(
            "poll_id", "inmate_id", *value_exprs
        )


BOND = History(
    "bond",
    schemas.BOND,
    gate="bail_amount <> 0 OR bail_status <> ''",
    from_record={
        "amount": "nullif(bail_amount, 0)",
        "value": "if(bail_amount <> 0, NULL, bail_status)",
    },
    from_table={"amount": "amount", "value": "status"},
)
CHARGES = History(
    "charges",
    schemas.CHARGES,
    gate="statute IS NOT NULL",
    from_record={"value": "statute", "description": "description"},
    from_table={"value": "statute", "description": "description"},
)
COURT = History(
    "court",
    schemas.COURT,
    gate="next_court_date IS NOT NULL",
    from_record={"date": "next_court_date", "value": "courthouse_location"},
    from_table={"date": "date", "value": "location"},
)
HOUSING = History(
    "housing",
    schemas.HOUSING,
    gate="housing_location <> ''",
    from_record={"value": "housing_location"},
    from_table={"value": "location"},
)
VISITATION = History(
    "visitation",
    schemas.VISITATION,
    gate=f"NOT startswith(visiting_information, '{VISIT_PLACEHOLDER}')",
    from_record={"value": "visiting_information"},
    from_table={"value": "visitation"},
)

HISTORIES = (BOND, CHARGES, COURT, HOUSING, VISITATION)

# Histories in which each row supersedes the previous one. Court appointments accumulate instead.
STATE_HISTORIES = (BOND, CHARGES, HOUSING, VISITATION)


def read_history_entries(
    tables: TableSource, histories: Iterable[History] = HISTORIES
) -> DataFrame:
    """Read the stored history tables and union them into one DataFrame of entries."""
    return union_all(
        history.entries(tables.read(history.table)) for history in histories
    )


def split_entries(
    entries_df: DataFrame, histories: Iterable[History] = HISTORIES
) -> dict[Table, DataFrame]:
    """Split entries into one DataFrame per history table, ready to be committed."""
    return {history.table: history.rows(entries_df) for history in histories}


def table_name() -> Column:
    """Return a column that maps an entry's ``history`` label to the name of its stored table."""
    when_clauses = " ".join(
        f"WHEN '{history.label}' THEN '{history.table.name}'" for history in HISTORIES
    )
    return expr(f"CASE history {when_clauses} END AS table_name")
