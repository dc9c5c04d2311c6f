"""A quarantine that holds rejected transaction lines until they are repaired."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardvigil.model import LONG, TEXT, build_schema
from cardvigil.storage.control import FileLedger
from cardvigil.storage.tables import BatchTable

LINE_KEY = ["file_name", "line_no"]
RESOLVED_SCHEMA = build_schema(file_name=TEXT, line_no=LONG, load_no=LONG)
# The placeholder file name recorded in the ledger for a repair load.
REPAIRS_LEDGER_ENTRY = "repaired lines"


@dataclass(frozen=True)
class LineQuarantine:
    """Quarantined transaction lines. ``settled`` lists the lines resolved by each repair load.

    Lines are released only once the ledger records that load, which also commits its appended rows.
    """

    rejected: BatchTable
    settled: BatchTable
    ledger: FileLedger

    def read(self) -> DataFrame:
        if not self.settled.exists():
            return self.rejected.read()
        repair_loads_df = self.ledger.table.read().where(
            col("file_name") == REPAIRS_LEDGER_ENTRY
        )
        resolved_df = self.settled.read().join(repair_loads_df, "load_no", "semi")
        return self.rejected.read().join(resolved_df, LINE_KEY, "anti")
