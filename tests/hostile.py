"""Generate random edge-case data with frequent key collisions, timestamp ties, nulls and duplicates.

All names, numbers and malformed lines are synthetic.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from cardvigil.model import OPEN_END_TIME
from tests.support import SCHEMAS, at, make_file_lines, make_workbook, write_export

CARDS = ["k1", "k2", "k3", "k4", "k5", "k6"]
ACCOUNTS = ["a1", "a2", "a3", "a4", "a5"]
CLIENTS = ["c1", "c2", "c3", "c4"]
TERMINALS = ["t1", "t2", "t3", "t4"]
PASSPORTS = ["p1", "p2", "p3", "same"]
CITIES = ["Aton", "aton", "Bton", "Ётон"]
# Gaps that put transactions at, just before and just after the fraud rules' time thresholds.
GAP_SECONDS = [0, 0, 0, 1, 1, 60, 399, 400, 1199, 1200, 3599, 3600]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.moments = [
            at("28 22:00") + timedelta(seconds=1200 * n) for n in range(0, 36, 3)
        ]
        self.moments += [
            at("1"),
            at("15 12:00"),
            at("30 09:12:55"),
            at("31 02:30"),
            at("31 10:00"),
        ]

    def pick(self, values: list, null_rate: float = 0.08):
        return None if self.random.random() < null_rate else self.random.choice(values)

    def moment(self, null_rate: float = 0.0):
        base_time = self.pick(self.moments, null_rate)
        return base_time and base_time + timedelta(
            seconds=self.random.choice([-1, 0, 0, 1])
        )

    def with_copies(self, rows: list) -> list:
        return rows + self.random.choices(rows, k=len(rows) // 6)

    def card(self) -> tuple:
        card_numbers = [*CARDS, *[f"{card}  " for card in CARDS], "   "]
        return self.pick(card_numbers), self.pick([*ACCOUNTS, "a9"])

    def account(self) -> tuple:
        return self.pick(ACCOUNTS), self.moment(0.3), self.pick([*CLIENTS, "c9"])

    def client(self) -> tuple:
        personal_fields = (
            self.pick(CLIENTS),
            self.pick(["Доу", "Doe"]),
            "Sam",
            self.pick(["X"], 0.5),
            None,
        )
        return (
            *personal_fields,
            self.pick(PASSPORTS),
            self.moment(0.3),
            self.pick(["1", "2", "same"], 0.4),
        )

    def terminal(self) -> tuple:
        return self.pick(TERMINALS), "POS", self.pick(CITIES), self.pick(["x", "y"])

    def history(self, make_row, size: int) -> list:
        def make_effective_to():
            return OPEN_END_TIME if self.random.random() < 0.5 else self.moment()

        rows = [
            (*make_row(), self.moment(), make_effective_to(), self.pick("NNNNY", 0))
            for _ in range(size)
        ]
        return self.with_copies(rows)

    def source(self, make_row, history: list) -> list:
        """Mix sampled history rows with new ones, so some keys are deleted and some are unchanged."""
        rows = [row[:-3] for row in self.random.choices(history, k=3)] + [
            make_row(),
            make_row(),
        ]
        update_times = [
            *map(at, ["30 09:41:07", "30 12:00", "31 02:30", "31 02:30:01", "31 10:00"])
        ]
        return [
            (*row, self.moment(0.2), self.pick(update_times, 0.2))
            for row in rows + rows[:3]
        ]

    def transactions(self) -> list:
        rows = []
        for card in [*CARDS, "k1", "k1", "k9", None]:
            timestamp, amount = self.moments[0], 9
            for _ in range(40):
                is_guessing = self.random.random() < 0.75 and amount > 1
                timestamp += timedelta(
                    seconds=self.pick(
                        GAP_SECONDS[:8] if is_guessing else GAP_SECONDS, 0
                    )
                )
                amount = (
                    amount - 1 if is_guessing else self.random.choice([-1, 0, 9, 9, 9])
                )
                result = self.pick(["REJECT"] * 12 + ["SUCCESS"] * 5 + ["Reject"], 0.02)
                trans_id = self.pick([f"{len(rows):04}"] * 9 + ["0001"], 0.04)
                operation_fields = (
                    self.pick([timestamp], 0.02),
                    card,
                    self.pick(["PAYMENT", "CASH_OUT"]),
                )
                outcome_fields = self.pick([Decimal(amount)], 0.02), result
                rows.append(
                    (
                        trans_id,
                        *operation_fields,
                        *outcome_fields,
                        self.pick([*TERMINALS, "t9"]),
                    )
                )
        for duplicate_row in self.random.choices(rows, k=12):
            rows += [duplicate_row] * self.random.randrange(3, 10)
        return self.with_copies(rows)

    def lines(self, transactions: list) -> list:
        def format_line(row: tuple) -> str:
            fields = [row[0], row[1], row[4], *row[2:4], *row[5:]]
            return ";".join("" if field is None else str(field) for field in fields)

        def replace_id(row: tuple) -> tuple:
            return (
                self.pick(["n1", "n2", "n3", "n4", "n5", "n6", "n7", "n8"], 0.2),
                *row[1:],
            )

        edge_values = ["2024-03-31 02:30:00;1,005", ";-0.004", "2024-02-30 10:00:00;1"]
        edge_values += ["30.03.2024;1", ";99999999,995", ";1e3", ";٣", ";5,"]
        edge_values += [" 2024-03-30 10:00:00;1"]
        malformed_lines = [
            "",
            ";;;;;;",
            ";;;;;;;",
            *[f"b;{values};k1;;;t1" for values in edge_values],
        ]
        file_lines = make_file_lines("transactions_31032024_empty.txt")
        file_lines += make_file_lines("transactions_130032024", "x")
        for suffix in ("30032024_x", "30032024_y", "01042024_x"):
            resent_rows = self.random.choices(transactions, k=4)
            late_rows = self.random.choices(transactions, k=8)
            rows = [*resent_rows, *map(replace_id, late_rows)]
            file_lines += make_file_lines(
                f"transactions_{suffix}.txt", *map(format_line, rows), *malformed_lines
            )
        return file_lines

    def workbooks(self) -> list:
        def make_entry() -> tuple:
            day = self.pick(
                [45352, 45380, "2024-03-02", "2024-3-2", "2024-02-30", "45352"]
            )
            return day, self.pick([*PASSPORTS, "p7", "p8", "p9"])

        files = []
        for day in ("30032024", "31032024", "01042024"):
            terminals = [self.terminal() for _ in range(4)]
            files.append((f"terminals_{day}_x.xlsx", make_workbook(*terminals, [])))
            files.append(
                (
                    f"passport_blacklist_{day}_x",
                    make_workbook(*[make_entry() for _ in range(9)]),
                )
            )
        return files

    def repairs(self, lines: list) -> list:
        """Generate valid and invalid line corrections, often several per line with tied timestamps."""
        sampled_lines = self.random.choices(lines, k=len(lines))
        timestamps = [at("30"), at("31")]
        return [
            (*line[:2], self.pick(lines, 0)[2], self.pick(timestamps, 0))
            for line in sampled_lines
        ]

    def late_workbooks(self) -> list:
        days = ("28032024", "29032024", "30032024", "01042024", "04042024", "05042024")
        workbooks = [make_workbook(self.terminal(), self.terminal()) for _ in days]
        file_names = [f"terminals_{day}_y.xlsx" for day in days]
        return [*zip(file_names, workbooks), ("terminals_31032024_y.xlsx", b"cut off")]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    generator = _EdgeCaseGenerator(seed)
    tables = {}
    for make_row in (
        generator.card,
        generator.account,
        generator.client,
        generator.terminal,
    ):
        name = make_row.__name__
        history = tables[f"{name}_history"] = generator.history(
            make_row, 14 if name == "card" else 11
        )
        if name != "terminal":
            tables[f"bank_{name}s"] = generator.source(make_row, history)
    blacklist_entries = [
        (generator.pick(PASSPORTS[:2], 0.2), generator.moment(0.2)) for _ in range(4)
    ]
    transactions = generator.transactions()
    lines = generator.lines(transactions)
    return tables | {
        "fact_transactions": transactions,
        "fact_blacklist": blacklist_entries,
        "transaction_lines": lines,
        "feed_workbooks": generator.workbooks(),
        "repaired_lines": generator.with_copies(generator.repairs(lines)),
        "late_workbooks": generator.late_workbooks(),
    }


def write_mixed_export(folder: Path, clean_folder: str, seed: int = 1) -> str:
    """Write an export that combines a clean export's rows with generated edge-case rows."""
    edge_case_tables = generate_edge_case_tables(seed)

    def build_rows(name: str) -> list:
        clean_rows = pq.read_table(f"{clean_folder}/{name}.parquet").to_pylist()
        return [tuple(row.values()) for row in clean_rows] + edge_case_tables.get(
            name, []
        )

    return write_export(folder, **{name: build_rows(name) for name in SCHEMAS})
