"""Warehouse entities and their table schemas.

All timestamps are timezone-naive, with second precision. Tables have no constraints: any column
may be null, keys may be duplicated and foreign keys may be orphaned.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIME = TimestampNTZType()
DAY = DateType()
INT = IntegerType()
LONG = LongType()
AMOUNT = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)

# Sentinels: the effective_to of a current version, and a table's watermark before its first load.
OPEN_END_TIME = datetime(9999, 12, 31)
INITIAL_WATERMARK = datetime(1890, 1, 1)

# Values of oper_result.
SUCCESS = "SUCCESS"
REJECT = "REJECT"

# Values of deleted_flg.
DELETED = "Y"
NOT_DELETED = "N"


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by the given nullable columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Entity:
    """A warehouse entity stored in ``table``. Its first column is its business key."""

    name: str
    table: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return list(self.schema.names)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]


class Dimension(Entity):
    """A slowly changing dimension, stored with its version history (SCD Type 2)."""

    @property
    def source_schema(self) -> StructType:
        return build_schema(self.schema, create_dt=TIME, update_dt=TIME)

    @property
    def staging_schema(self) -> StructType:
        return build_schema(self.schema, update_dt=TIME)

    @property
    def history_schema(self) -> StructType:
        return build_schema(
            self.schema, effective_from=TIME, effective_to=TIME, deleted_flg=TEXT
        )


TRANSACTIONS = Entity(
    "transactions",
    "fact_transactions",
    build_schema(
        trans_id=TEXT,
        trans_date=TIME,
        card_num=TEXT,
        oper_type=TEXT,
        amt=AMOUNT,
        oper_result=TEXT,
        terminal=TEXT,
    ),
)
BLACKLIST = Entity(
    "blacklist", "fact_blacklist", build_schema(passport_num=TEXT, entry_dt=TIME)
)

CARDS = Dimension("cards", "card_history", build_schema(card_num=TEXT, account=TEXT))
ACCOUNTS = Dimension(
    "accounts",
    "account_history",
    build_schema(account=TEXT, valid_to=TIME, client=TEXT),
)
CLIENTS = Dimension(
    "clients",
    "client_history",
    build_schema(
        client_id=TEXT,
        last_name=TEXT,
        first_name=TEXT,
        patronymic=TEXT,
        date_of_birth=TIME,
        passport_num=TEXT,
        passport_valid_to=TIME,
        phone=TEXT,
    ),
)
TERMINALS = Dimension(
    "terminals",
    "terminal_history",
    build_schema(
        terminal_id=TEXT, terminal_type=TEXT, terminal_city=TEXT, terminal_address=TEXT
    ),
)

FACTS = (TRANSACTIONS, BLACKLIST)
BANK_DIMENSIONS = (CARDS, ACCOUNTS, CLIENTS)
DIMENSIONS = (*BANK_DIMENSIONS, TERMINALS)

# Maximum length of each transaction string column.
TRANSACTION_WIDTHS = {
    "trans_id": 15,
    "card_num": 19,
    "oper_type": 10,
    "oper_result": 10,
    "terminal": 8,
}

WATERMARKS_SCHEMA = build_schema(schema_name=TEXT, table_name=TEXT, last_update_dt=TIME)
REPORT_SCHEMA = build_schema(
    event_dt=TIME,
    passport_num=TEXT,
    fio=TEXT,
    phone=TEXT,
    event_type=TEXT,
    report_dt=TIME,
)
LINES_SCHEMA = build_schema(file_name=TEXT, line_no=LONG, line=TEXT)
REPAIRS_SCHEMA = build_schema(LINES_SCHEMA, received_dt=TIME)
WORKBOOKS_SCHEMA = build_schema(file_name=TEXT, content=BinaryType())
