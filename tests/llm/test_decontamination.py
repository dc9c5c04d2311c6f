"""Tests for benchmark decontamination. All questions are synthetic."""

from __future__ import annotations

import re

from cardvigil.llm.decontamination import (
    LEAK_COLUMNS,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests import support
from tests.llm.corpus import make_documents, random_text, collect_results

QUESTION_TEMPLATE = (
    "{a} walks {x} {far} to the market and buys {y} apples for {b}. On the way back {a} gives half "
    "of the apples to {b} and walks {z} more {far}. How many apples does {c} have left?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    a="Tom", b="Mary", c="Tom", x=3, y=12, z=3, far="miles"
)
BENCHMARK_ITEMS = [
    *enumerate(
        [ORIGINAL_QUESTION, random_text(40, 1), random_text(40, 1), None, "too short"],
        start=1,
    ),
    (None, random_text(30, 2)),
]


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return support.frame(spark, items, "item_id long, text string")


def wrap_in_filler(passage: str) -> str:
    return f"{random_text(30, 7)} zzz {passage} zzz {random_text(30, 8)}"


def count_shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_flags_copied_and_reparameterised_questions(spark):
    num_words = len(ORIGINAL_QUESTION.split())
    params = {
        "a": "Élise",
        "b": "Omar",
        "x": "2.5",
        "y": "twenty",
        "z": "1,000",
        "far": "km",
    }
    cases = [
        (wrap_in_filler(ORIGINAL_QUESTION), True, 1, num_words, False),
        (
            wrap_in_filler(ORIGINAL_QUESTION.upper().replace(" ", "!$%\n")),
            True,
            1,
            num_words,
            False,
        ),
        (
            wrap_in_filler(QUESTION_TEMPLATE.format(**params, c="Élise")),
            True,
            1,
            num_words,
            True,
        ),
        (
            wrap_in_filler(
                QUESTION_TEMPLATE.format(**params | {"far": "%"}, c="Élise")
            ),
            True,
            1,
            29,
            True,
        ),
        (
            wrap_in_filler(QUESTION_TEMPLATE.format(**params, c="Omar")),
            False,
            None,
            None,
            None,
        ),
        (
            wrap_in_filler(" ".join(random_text(40, 1).split()[9:22])),
            True,
            2,
            13,
            False,
        ),
        (
            wrap_in_filler(" ".join(random_text(40, 1).split()[9:21])),
            False,
            None,
            None,
            None,
        ),
        (f"{random_text(60_000, 3)} {random_text(40, 1)}", True, 2, 40, False),
        (wrap_in_filler(random_text(30, 2)), True, None, 30, False),
        *[
            (text, False, None, None, None)
            for text in (None, "", "too short", random_text(500, 4))
        ],
    ]
    flagged_df = flag_contaminated(
        make_documents(spark, [case[0] for case in cases]), make_benchmark(spark)
    )
    actual = collect_results(flagged_df, "doc_id", "contaminated", *LEAK_COLUMNS)
    assert sorted(actual) == [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]
    assert not re.search("Python|Pandas|Arrow", support.get_physical_plan(flagged_df))


def test_ignores_lists_of_numbers_and_names(spark):
    items = [
        (1, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
        (2, "Ann Bob Cy Di Ed Flo Gus Hal Ivy Jo"),
    ]
    docs_df = make_documents(
        spark, ["9 8 7 6 5 4 3 2 1 9 8 7 6 5", random_text(30, 0).title()]
    )
    assert find_leaks(docs_df, make_benchmark(spark, items)).isEmpty()


def test_shuffle_join_fallback_matches_broadcast_join(spark):
    docs_df = make_documents(
        spark,
        [
            wrap_in_filler(ORIGINAL_QUESTION) + wrap_in_filler(random_text(40, 1)),
            random_text(20_000, 5),
        ],
    )
    with support.settings(spark, support.NO_BROADCASTS):
        shuffled_df = find_leaks(
            docs_df, make_benchmark(spark), max_broadcast_windows=10
        )
        broadcast_joins = re.findall(
            r"Broadcast\w*Join.*", support.get_physical_plan(shuffled_df)
        )
        assert all("_bloom_filter" in join for join in broadcast_joins)
        assert len(leaks := shuffled_df.collect()) == 2
        assert (
            0
            < count_shuffled_rows(shuffled_df._jdf.queryExecution().executedPlan())
            < 1_000
        )
        support.assert_same_rows(leaks, find_leaks(docs_df, make_benchmark(spark)))


def test_drops_contaminated_rows_by_text_not_id(spark):
    clean_rows = [
        (1, random_text(50, 5)),
        (None, random_text(50, 6)),
        (2, None),
        (2, None),
    ]
    docs_df = make_documents(
        spark,
        [
            *clean_rows,
            (1, ORIGINAL_QUESTION),
            (1, ORIGINAL_QUESTION),
            (None, ORIGINAL_QUESTION),
        ],
    )
    clean_df = drop_contaminated(docs_df, make_benchmark(spark))
    assert clean_df.columns == docs_df.columns
    support.assert_same_rows(collect_results(clean_df, "doc_id", "text"), clean_rows)


def test_handles_empty_inputs(spark):
    assert (
        flag_contaminated(make_documents(spark, []), make_benchmark(spark)).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents(spark, [ORIGINAL_QUESTION]), make_benchmark(spark, [])
        ).count()
        == 1
    )
