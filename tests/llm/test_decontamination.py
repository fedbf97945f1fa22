"""Tests for benchmark decontamination, using synthetic questions and documents."""

import re

import pytest

from footfall.llm.decontamination import LeakRule, drop_contaminated, find_leaks
from footfall.operators.joins import BROADCAST_THRESHOLD_SETTING
from tests.llm.support import SCHEMAS, documents, get_physical_plan, generate_text
from tests.support.samples import make_df, collect_sorted

TEMPLATE = (
    "{0} walks {2} {4} to the market and buys apples for {1}. Later {1} walks {3} {4} to the lake "
    "and meets {0} there. How many {4} did {0} and {1} walk in total?"
)
QUESTION = TEMPLATE.format("Ann", "Ben", "3", "1,200.5", "miles")
ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, "Who painted the ceiling of the chapel?"),
    (3, "Compute 12 + 7 * 3 - 4 / 2 + 9 - 1"),
    (4, generate_text("item", 200)),
    (5, "the end"),
    (6, None),
]
INCONSISTENT = (
    "Cat walks 3 miles to the market and buys apples for Dan. Later Eve walks 9 hours to the lake "
    "and meets Fay there. How many grams did Gus and Hal walk in total?"
)
CASES = {
    "verbatim": (QUESTION, (1, False)),
    "upper case": (QUESTION.upper(), (1, False)),
    "lower case": (QUESTION.lower(), (1, False)),
    "title case": (QUESTION.title(), (1, False)),
    "other spacing": (QUESTION.replace(" ", " *\n"), (1, False)),
    "new values": (TEMPLATE.format("Zoë", "Omar", "seven", "8", "km"), (1, True)),
    "an inserted word": (QUESTION.replace("the lake", "the frozen lake"), (1, False)),
    "a short item": ("who painted the ceiling of the chapel", (2, False)),
    "figures only": ("Compute 12+7*3-4/2+9-1", (3, False)),
    "part of a long item": (
        " ".join(generate_text("item", 200).split()[43:65]),
        (4, False),
    ),
    "inconsistent slots": (INCONSISTENT, None),
    "other figures": ("Compute 1 2 3 4 5 6 7 8 9 10", None),
    "a shared phrase": ("Joe walks 2 miles to the market and buys nothing", None),
    "too short to tell": ("the end", None),
}


@pytest.fixture
def benchmark(spark):
    return make_df(spark, SCHEMAS["benchmark"], ITEMS)


@pytest.mark.parametrize("broadcast", [True, False])
def test_finds_leaks_without_false_positives(spark, benchmark, setting, broadcast):
    if not broadcast:
        setting(BROADCAST_THRESHOLD_SETTING, "0")
        setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = [
        f"{generate_text(name)} {text} {generate_text(text)}"
        for name, (text, _) in CASES.items()
    ]
    leaks = find_leaks(documents(spark, enumerate(texts)), benchmark)
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_physical_plan(leaks)
    )
    actual = collect_sorted(leaks, "doc_id", "item_id", "reparameterised")
    expected = [(name, *leak) for name, (_, leak) in CASES.items() if leak]
    assert [(list(CASES)[doc_id], *leak) for doc_id, *leak in actual] == expected


def test_flags_inconsistent_slots_when_consistency_check_is_disabled(spark, benchmark):
    docs = documents(spark, [(1, INCONSISTENT)])
    assert collect_sorted(
        find_leaks(docs, benchmark, LeakRule(min_consistency=0)), "coverage"
    ) == [(1.0,)]


def test_drop_contaminated_preserves_clean_rows_and_columns(spark, benchmark):
    clean_rows = [
        (1, None, "a"),
        (2, generate_text(2), "b"),
        (2, generate_text(2), "b"),
    ]
    rows = [*clean_rows, (3, QUESTION, "c"), (3, QUESTION, "c"), (None, QUESTION, "d")]
    docs = make_df(spark, "doc_id bigint, text string, tokens string", rows)
    assert collect_sorted(drop_contaminated(docs, benchmark)) == clean_rows
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)


def test_keeps_clean_text_sharing_doc_id_with_contaminated_text(spark, benchmark):
    clean_rows = [(None, generate_text(1)), (1, generate_text(2))]
    docs = documents(spark, [*clean_rows, (None, QUESTION), (1, QUESTION)])
    assert collect_sorted(drop_contaminated(docs, benchmark)) == clean_rows
