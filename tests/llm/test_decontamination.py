"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import random
import re

import pytest

from inclina.llm.decontamination import (
    MatchConfig,
    summarize_contamination,
    drop_contaminated,
    find_leaks,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import physical_plan

QUESTION_TEMPLATE = (
    "{} walks {} {} to the old mill while {} walks {} {} to the far lake. "
    "How much farther than {} does {} walk if {} {} are uphill?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Ada", 3, "miles", "Ben", 5, "miles", "Ada", "Ben", 3, "miles"
)
NUMERIC_ITEM = "what is 1 2 3 4 5 6 7 8 9 10 11 12 13"
SHORT_ITEM = "why do owls hunt at night"
WEIGHT_QUESTION_TEMPLATE = (
    "{} has {} kg, {} has {} kg and {} has {} kg. How much do they have?"
)
MEAN_QUESTION_TEMPLATE = "What is the mean of " + ", ".join(["{}"] * 20) + "?"


def benchmark(spark, texts):
    return table(spark, enumerate(texts), "item_id long, text string")


@pytest.mark.parametrize("limit", [10**6, 0], ids=["broadcast", "shuffled"])
def test_detects_copies_without_false_positives(spark, limit):
    variant = QUESTION_TEMPLATE.format(
        "Zoe", "seven", "km", "Max", "1,200.5", "km", "Zoe", "Max", "seven", "km"
    )
    verbatim = [
        f"Solve this. {BENCHMARK_ITEM} Good luck",
        BENCHMARK_ITEM.upper(),
        BENCHMARK_ITEM.lower(),
        NUMERIC_ITEM,
        f"So {SHORT_ITEM}?",
    ]
    verbatim.append(BENCHMARK_ITEM.replace("lake.", "lake, believe it or not."))
    reparameterised = [variant, f"{variant} {BENCHMARK_ITEM}"]
    clean = [
        QUESTION_TEMPLATE.format(
            "Zoe", 1, "km", "Max", 2, "feet", "Kim", "Lee", 4, "yards"
        ),
        "what is " + "0 " * 20,
        "to the old mill while Ben walks 5 miles",
        "why do owls hunt at dawn",
        "too short",
    ]
    docs = documents(spark, verbatim + reparameterised + clean)
    items = benchmark(spark, [BENCHMARK_ITEM, NUMERIC_ITEM, SHORT_ITEM, "too short"])
    result = summarize_contamination(
        docs, items, MatchConfig(max_broadcast_windows=limit)
    )
    expected = [(True, 1, 1.0, False)] * len(verbatim) + [(True, 1, 1.0, True)] * 2
    expected += [(False, 0, 0.0, False)] * len(clean)
    assert [row[1:] for row in sorted(result.collect())] == expected
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(result)
    )


def test_matching_is_case_insensitive(spark):
    rng = random.Random(3)
    mixed_case = " ".join(
        rng.choice([str.lower, str.title, str.upper])(word)
        for word in BENCHMARK_ITEM.split()
    )
    reparameterised = BENCHMARK_ITEM.replace("3", "8").title()
    docs = documents(
        spark,
        [
            BENCHMARK_ITEM.title(),
            mixed_case,
            reparameterised,
            " ".join(["Some Other Names"] * 20),
        ],
    )
    leaks = find_leaks(docs, benchmark(spark, [BENCHMARK_ITEM]))
    actual = sorted(
        (row.doc_id, row.coverage, row.reparameterised) for row in leaks.collect()
    )
    assert actual == [(0, 1.0, False), (1, 1.0, False), (2, 1.0, True)]


def test_multiword_number_matches_single_placeholder(spark):
    short_distance = "twenty-five"
    long_distance = "Six hundred sixteen"
    variant = QUESTION_TEMPLATE.format(
        "Zoe",
        short_distance,
        "km",
        "Max",
        long_distance,
        "km",
        "Zoe",
        "Max",
        short_distance,
        "km",
    )
    docs = documents(spark, [variant, "one " * 50_000])
    (leak,) = find_leaks(docs, benchmark(spark, [BENCHMARK_ITEM])).collect()
    assert (leak.doc_id, leak.coverage, leak.reparameterised) == (0, 1.0, True)


@pytest.mark.parametrize("limit", [10**6, 0], ids=["broadcast", "shuffled"])
def test_detects_reparameterised_questions_with_many_values(spark, limit):
    weight_question = WEIGHT_QUESTION_TEMPLATE.format("Tom", 5, "Ann", 3, "Bob", 7)
    mean_question = MEAN_QUESTION_TEMPLATE.format(*range(12, 32))
    mean_variant = MEAN_QUESTION_TEMPLATE.format(*range(50, 70))
    rows = [
        (0, WEIGHT_QUESTION_TEMPLATE.format("Zoe", 8, "Max", 2, "Kim", 4)),
        (None, f"Try this. {mean_variant}"),
        (2, MEAN_QUESTION_TEMPLATE.format(*[0] * 20)),
        (3, mean_variant.removeprefix("What is the mean of")),
        (4, mean_variant.removeprefix("What is the")),
    ]
    docs = table(spark, rows, "doc_id long, text string")
    items = table(
        spark,
        [(0, weight_question), (None, mean_question)],
        "item_id long, text string",
    )
    leaks = collect_by_id(
        find_leaks(docs, items, MatchConfig(max_broadcast_windows=limit))
    )
    assert {doc_id: row[1:] for doc_id, row in leaks.items()} == {
        0: (0, 18, 0, True, 1.0),
        None: (None, 25, 2, True, 1.0),
        4: (None, 22, 0, True, 22 / 25),
    }


def test_matches_benchmark_with_only_short_questions(spark):
    docs = documents(spark, ["What is 8 + 9 * 2 - 6?", "What is 1 + 2 * 3 - 4?"])
    leaks = find_leaks(docs, benchmark(spark, ["What is 1 + 2 * 3 - 4?"]))
    assert sorted(leaks.collect()) == [
        (0, 0, 6, 0, True, 1.0),
        (1, 0, 6, 0, False, 1.0),
    ]


def test_repeated_template_is_counted_once(spark):
    item = "Tom has 5 kg, Ann has 3 kg, Bob has 7 kg, Sue has 2 kg. Who has most?"
    docs = documents(spark, [item, "Zoe has 1 kg, Max has 9 kg."])
    assert find_leaks(docs, benchmark(spark, [item])).collect() == [
        (0, 0, 19, 0, False, 1.0)
    ]


def test_numeric_tables_match_only_exact_copies(spark):
    """Joining these inputs on the template would produce two billion window pairs."""
    rng = random.Random(4)
    items = [" ".join(map(str, rng.choices(range(1000), k=107))) for _ in range(200)]
    numeric_text = " ".join(map(str, rng.choices(range(1000), k=50_000)))
    docs = documents(spark, [numeric_text, f"{numeric_text} {items[7]}"])
    leaks = find_leaks(docs, benchmark(spark, items))
    assert [row[:4] for row in leaks.collect()] == [(1, 7, 107, 50_000)]


def test_partial_copies_match_brute_force_window_search(spark):
    rng = random.Random(9)
    items = [random_words(seed, rng.randrange(8, 40), 30) for seed in range(25)]
    texts = []
    for seed in range(100, 300):
        excerpt = rng.choice(items)[rng.randrange(6) : rng.randrange(8, 40)]
        texts.append(
            random_words(seed, rng.randrange(30), 30) + excerpt * rng.randrange(3)
        )
    expected = []
    for doc_id, words in enumerate(texts):
        windows = [words[start : start + 8] for start in range(len(words) - 7)]
        for item_id, item in enumerate(items):
            matched_positions = {
                start + i
                for start in range(len(item))
                if item[start : start + 8] in windows
                for i in range(8)
            }
            if len(matched_positions) >= min(13, 0.7 * len(item)):
                expected.append((doc_id, item_id, len(matched_positions)))
    leaks = find_leaks(
        documents(spark, map(" ".join, texts)), benchmark(spark, map(" ".join, items))
    )
    assert len(expected) > 50 and sorted(row[:3] for row in leaks.collect()) == expected


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (0, None),
        (20, BENCHMARK_ITEM),
        (20, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
    ]
    rows.append((21, "filler " * 200_000 + BENCHMARK_ITEM))
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "leaking", "tokens"
    )
    items = table(
        spark,
        [(None, BENCHMARK_ITEM), (None, BENCHMARK_ITEM), (1, None), (2, "")],
        "item_id long, text string",
    )
    items = with_conflicting_columns(items, "doc_id", "window")
    leaks = collect_by_id(find_leaks(docs, items))
    assert {doc_id: row.first_token for doc_id, row in leaks.items()} == {
        20: 0,
        None: 0,
        21: 200_000,
    }
    clean_docs = drop_contaminated(docs, items)
    assert (
        clean_docs.columns == docs.columns
        and clean_docs.count() == len(EDGE_CASE_TEXTS) + 1
    )
    assert drop_contaminated(docs, items.limit(0)).count() == len(rows)
    null_id_docs = docs.where("doc_id IS NULL")
    assert summarize_contamination(null_id_docs, items).collect() == [
        (None, True, 1, 1.0, False)
    ]
    assert summarize_contamination(docs.limit(0), items).collect() == []
