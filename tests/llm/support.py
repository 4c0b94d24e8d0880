"""Small corpora and helpers shared across test modules."""

import random

from inclina.functions.literals import constant_dataframe

# Edge cases for word tokenization.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "Two  WORDS",
    "two words",
    "ÉCOLE école\u00a0no-break\u2003em 日本語のテキスト 🧿🧿",
    "nul\x00inside nul\x00 nul",
    "abcdefgh abcdefghi abcdefghabcdefgh abcdefghabcdefgH abcdefgh" + "z" * 3000,
]


def table(spark, rows, schema, num_partitions=2):
    return constant_dataframe(spark, rows, schema).repartition(num_partitions)


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df, *column_names):
    """Add columns whose names collide with output or intermediate columns."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in column_names))


def random_words(seed, count, vocab_size=10**6):
    """Generate random lowercase nonsense words."""
    word_ids = random.Random(seed).choices(range(vocab_size), k=count)
    return [
        f"w{word_id}".translate(str.maketrans("0123456789", "abcdefghij"))
        for word_id in word_ids
    ]


def collect_by_id(df):
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
