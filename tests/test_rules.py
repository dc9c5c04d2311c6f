"""Boundary tests for the five fraud rules, with hand-computed expected results.

Each scenario has its own card, account and client, all named after it. Personal data is synthetic.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from cardvigil.fraud import rules
from cardvigil.fraud.enrichment import VersionMode
from cardvigil.fraud.events import detect_events
from cardvigil.model import OPEN_END_TIME, TRANSACTIONS
from cardvigil.sources.export import Export
from tests.support import assert_same_rows, at, write_export

# Transaction format: "day time terminal", or "day time amount result" (uses terminal A).
SCENARIOS = {
    "inside the hour": "2 10:00:00 A, 2 10:59:59 B",
    "exactly an hour": "2 10:00:00 A, 2 11:00:00 B",
    "only neighbours": "2 10:00:00 A, 2 10:10:00 A, 2 10:20:00 B",
    "there and back": "2 10:00:00 A, 2 10:10:00 B, 2 10:20:00 A",
    "unknown city": "2 10:00:00 A, 2 10:10:00 nowhere",
    "across midnight": "1 23:50:00 A, 2 00:10:00 B",
    "moved terminal": "2 10:00:00 moved",
    "full chain": "2 10:00:00 400 R, 2 10:05:00 300 R, 2 10:10:00 200 R, 2 10:19:59 100 S",
    "exactly 20 minutes": "2 10:00:00 400 R, 2 10:05:00 300 R, 2 10:10:00 200 R, 2 10:20:00 100 S",
    "three rows": "2 10:00:00 300 R, 2 10:01:00 200 R, 2 10:02:00 100 S",
    "unrelated first": "2 10:00:00 50 S, 2 10:01:00 300 R, 2 10:02:00 200 R, 2 10:03:00 100 S",
    "old first": "2 09:00:00 50 S, 2 10:01:00 300 R, 2 10:02:00 200 R, 2 10:03:00 100 S",
    "equal amounts": "2 10:00:00 400 R, 2 10:01:00 300 R, 2 10:02:00 300 R, 2 10:03:00 100 S",
    "at the limits": "2 00:00:00 A, 2 09:00:00 A",
    "past the limits": "2 00:00:01 A, 2 09:00:00 A",
}
DOCUMENT_LIMIT_SCENARIOS = ("at the limits", "past the limits")

CITY = rules.DIFFERENT_CITIES
GUESS = rules.AMOUNT_GUESSING
COMMON_EVENTS = {
    ("inside the hour", CITY, at("2 10:00")),
    ("only neighbours", CITY, at("2 10:10")),
    ("there and back", CITY, at("2 10:00")),
    ("there and back", CITY, at("2 10:10")),
    ("full chain", GUESS, at("2 10:19:59")),
    *[
        ("past the limits", rule, at("2 00:00:01"))
        for rule in rules.get_document_expiry_columns()
    ],
}
OLD_VERSION_EVENT = ("moved terminal", CITY, at("2 10:00"))
TWO_REJECTS_EVENT = ("unrelated first", GUESS, at("2 10:03"))


@pytest.fixture(scope="module")
def cases(tmp_path_factory) -> str:
    def parse_transaction(card: str, spec: str) -> tuple:
        day, time, *rest = spec.split()
        terminal, amount, result = (
            (rest[0], "1", "S") if len(rest) == 1 else ("A", *rest)
        )
        result = {"S": "SUCCESS", "R": "REJECT"}[result]
        return (
            "1",
            at(f"{day} {time}"),
            card,
            "PAYMENT",
            Decimal(amount),
            result,
            terminal,
        )

    active_version = (at("1"), OPEN_END_TIME, "N")
    expiries = {
        case: at("2") if case in DOCUMENT_LIMIT_SCENARIOS else None
        for case in SCENARIOS
    }
    cities = {"A": "Aton", "B": "Bton", "nowhere": None}
    return write_export(
        tmp_path_factory.mktemp("cases"),
        fact_transactions=[
            parse_transaction(case, spec)
            for case, specs in SCENARIOS.items()
            for spec in specs.split(",")
        ],
        fact_blacklist=[(case, at("2")) for case in DOCUMENT_LIMIT_SCENARIOS],
        card_history=[(f"{case}  ", case, *active_version) for case in SCENARIOS],
        account_history=[
            (case, expiry, case, *active_version) for case, expiry in expiries.items()
        ],
        client_history=[
            (case, "Doe", "Sam", None, None, case, expiries[case], "1", *active_version)
            for case in SCENARIOS
        ],
        terminal_history=[
            *[
                (terminal, "POS", city, "x", *active_version)
                for terminal, city in cities.items()
            ],
            ("moved", "POS", "Aton", "x", at("1"), at("1 11:59:59"), "N"),
            ("moved", "POS", "Bton", "x", at("1 12:00"), OPEN_END_TIME, "N"),
        ],
    )


@pytest.mark.parametrize(
    ("versions", "rejects", "further"),
    [
        (VersionMode.ALL, 2, {OLD_VERSION_EVENT, TWO_REJECTS_EVENT}),
        (VersionMode.AS_OF, 2, {TWO_REJECTS_EVENT}),
        (VersionMode.AS_OF, 3, set()),
    ],
)
def test_detects_expected_events(spark, cases, versions, rejects, further):
    export = Export(spark, cases)
    thresholds = rules.Thresholds(guess_rejects=rejects)
    events = detect_events(
        export.read(TRANSACTIONS), export, versions, thresholds
    ).collect()
    assert_same_rows(
        [(e.card_num, e.event_type, e.event_dt) for e in events],
        list(COMMON_EVENTS | further),
    )
    assert {event.fio for event in events} == {"Doe Sam "}


def test_guess_rejects_cannot_exceed_lookback():
    with pytest.raises(ValueError, match="guess_rejects"):
        rules.Thresholds(guess_rejects=4)
