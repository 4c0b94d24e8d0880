"""Detect benchmark items in documents, even with different numbers, names and units. Pure Spark SQL.

Documents and items are converted to templates and joined on their window hashes. The matching
windows of a document and an item that share the same offset form an *alignment*, along which the
item's full template is compared. An alignment is accepted if its slots are bound consistently: each
value in the item maps to one value in the document, and vice versa.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    get,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from inclina.llm.intermediates import id_list, materialize
from inclina.llm.tables import DOC_ID, TEXT
from inclina.llm.templates import NAME, is_slot, with_templates

ITEM_ID = "item_id"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Each window has ``window`` tokens. A shorter item forms a single window, and items under
    ``min_item_tokens`` are skipped because they could match by chance. Alignments that reach
    ``min_consistency`` must together cover ``min_coverage`` of the item, or ``enough_tokens`` tokens.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_consistency: float = 0.75
    min_coverage: float = 0.7
    enough_tokens: int = 13
    max_broadcast_windows: int = 500_000
    salts: int = 32


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and ``(item_id, text)`` benchmark item that it contains.

    ``matched_tokens`` is the number of item tokens found, ``coverage`` is their fraction of the
    item, and ``first_token`` is where the match starts in the document. A match is
    ``reparameterised`` if any slot value differs from the item's. Case and punctuation are ignored.
    Slot-only windows match any sequence of values, so an alignment needs at least one window that
    has a literal token or matches verbatim.

    Null and empty texts never match. Rows that share an id, including null, are treated as one
    document or item. Other columns are ignored.
    """
    matches = _matching_windows(docs, benchmark, config)
    token_pairs = matches.select(
        DOC_ID, ITEM_ID, "length", "shift", inline(_token_pairs())
    )
    # An alignment holds at most one entry per token of its item.
    slot_binding = when(col("slot"), struct("expected", "found"))
    alignments = token_pairs.groupBy(DOC_ID, ITEM_ID, "length", "shift").agg(
        collect_set("token_no").alias("covered"),
        collect_set(slot_binding).alias("bindings"),
    )
    n_distinct_values = least(
        *(size(array_distinct(f"bindings.{side}")) for side in ("expected", "found"))
    )
    consistent = alignments.filter(
        n_distinct_values >= config.min_consistency * size("bindings")
    )
    has_changed_slot = exists(
        "bindings", lambda binding: binding["expected"] != binding["found"]
    )
    # A repetitive template also matches its own copy at other offsets. Those extra matches must
    # not flag a verbatim copy as changed or double-count a document token.
    position_window = Window.partitionBy(DOC_ID, ITEM_ID, "place")
    n_matched = least(*(size(collect_set(side)) for side in ("token_no", "place")))
    leaks = (
        consistent.withColumn("changed", has_changed_slot)
        .withColumn("token_no", explode("covered"))
        .withColumn("place", col("token_no") + col("shift"))
        .withColumn("changed", bool_and("changed").over(position_window))
        .groupBy(DOC_ID, ITEM_ID)
        .agg(
            n_matched.alias("matched_tokens"),
            F.max("length").alias("length"),
            F.min("place").alias("first_token"),
            bool_or("changed").alias("reparameterised"),
        )
        .withColumn("coverage", col("matched_tokens") / col("length"))
    )
    has_enough_tokens = col("matched_tokens") >= config.enough_tokens
    return leaks.filter(
        has_enough_tokens | (col("coverage") >= config.min_coverage)
    ).drop("length")


def summarize_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return a ``contaminated`` flag and leak statistics for every row of ``docs``."""
    leak_stats = (
        find_leaks(docs, benchmark, config)
        .groupBy(col(DOC_ID).alias("leaking"))
        .agg(
            count("*").alias("n_items"),
            F.max("coverage").alias("coverage"),
            bool_or("reparameterised").alias("reparameterised"),
        )
    )
    joined = docs.select(DOC_ID).join(
        leak_stats, col(DOC_ID).eqNullSafe(col("leaking")), "left"
    )
    is_contaminated = isnotnull("n_items").alias("contaminated")
    defaults = {"n_items": 0, "coverage": 0.0, "reparameterised": False}
    return joined.select(DOC_ID, is_contaminated, *defaults).fillna(defaults)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the documents that contain no benchmark item, preserving all columns."""
    contaminated_ids = id_list(
        find_leaks(docs, benchmark, config).select(DOC_ID).distinct().toDF("leaking")
    )
    return docs.join(
        contaminated_ids, docs[DOC_ID].eqNullSafe(contaminated_ids["leaking"]), "anti"
    )


def _matching_windows(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return every item window whose template matches a document at an alignment's ``shift``.

    Alignments are found by joining on the window hash. An item's slot-only windows are then looked
    up at the exact position that each alignment implies.

    A benchmark too large to broadcast is replicated ``salts`` times for a salted join, because a
    passage shared by many documents would otherwise skew the join onto a single task.
    """
    item_windows = materialize(_item_windows(benchmark, config).distinct())
    counts_by_width = dict(item_windows.groupBy("width").count().collect())

    def build_doc_windows(texts: DataFrame) -> DataFrame:
        widths = sorted(counts_by_width) or [config.window]
        return _explode_windows(with_templates(texts, DOC_ID), widths, config).select(
            DOC_ID,
            "place",
            "window",
            "slot_run",
            _slice_window("tokens").alias("tokens"),
        )

    def join_windows(
        df: DataFrame, windows: DataFrame, join_key: str, position_col: str
    ) -> DataFrame:
        if sum(counts_by_width.values()) <= config.max_broadcast_windows:
            return df.join(broadcast(windows), join_key)
        salts = explode(sequence(lit(0), lit(config.salts - 1)))
        salted = df.withColumn("salt", pmod(F.hash(DOC_ID, position_col), config.salts))
        return salted.join(windows.withColumn("salt", salts), [join_key, "salt"]).drop(
            "salt"
        )

    seeds = join_windows(
        build_doc_windows(docs).drop("slot_run"), item_windows, "window", "place"
    ).drop("window")
    seeds = seeds.withColumn("shift", col("place") - col("item_place"))
    slot_runs = item_windows.filter(isnotnull("slot_run")).drop("window")
    if slot_runs.isEmpty():
        return seeds

    # Wrap the ids in structs to make the join keys null-safe.
    item_key = struct(ITEM_ID, "length").alias("item")
    doc_key = struct(DOC_ID).alias("doc")
    seeds = materialize(seeds)
    alignments = seeds.select(DOC_ID, item_key, "shift").distinct()
    candidates = join_windows(
        alignments, slot_runs.select("*", item_key), "item", "shift"
    ).select("*", doc_key, (col("item_place") + col("shift")).alias("place"))
    aligned_docs = docs.select(DOC_ID, TEXT, doc_key).join(
        id_list(candidates.select("doc").distinct()), "doc"
    )
    doc_windows = build_doc_windows(aligned_docs).select(
        doc_key, "place", "slot_run", "tokens"
    )
    return seeds.unionByName(
        candidates.join(doc_windows, ["doc", "place", "slot_run"]).drop("doc", "item")
    )


def _item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one fixed-size row per item window. A short item is one window of its own length."""
    items = with_templates(benchmark, ITEM_ID).withColumn("length", size("template"))
    windows = _explode_windows(
        items, range(config.min_item_tokens, config.window + 1), config
    )
    return windows.filter(col("width") == least("length", lit(config.window))).select(
        "window",
        "slot_run",
        "width",
        ITEM_ID,
        "length",
        col("place").alias("item_place"),
        transform(_slice_window("template"), is_slot).alias("slots"),
        transform(_slice_window("tokens"), lambda token: xxhash64(token)).alias(
            "values"
        ),
    )


def _explode_windows(
    templates: DataFrame, widths: Sequence[int], config: MatchConfig
) -> DataFrame:
    """Return one row per ``width``, ``place`` and distinct window template, hashed as ``window``.

    A slot-only window stores that hash in ``slot_run`` and the hash of its tokens in ``window``.
    Otherwise every sequence of numbers in a document would join to every one in the benchmark.
    """
    with_widths = templates.withColumn("width", explode(array(*map(lit, widths))))
    max_start = size("template") - col("width")
    windows = with_widths.withColumn(
        "place", explode(when(max_start >= 0, sequence(lit(0), max_start)))
    )
    symbols = {
        f"symbol_{offset}": coalesce(
            when(col("width") > offset, get("template", col("place") + offset)), lit(0)
        )
        for offset in range(config.window)
    }
    n_slots = sum(is_slot(col(symbol)).cast("int") for symbol in symbols)
    has_name = reduce(or_, (col(symbol) == NAME for symbol in symbols))
    is_slot_only = n_slots == col("width")
    template_hash = xxhash64(*symbols)
    window_hash = when(is_slot_only, xxhash64(_slice_window("tokens"))).otherwise(
        template_hash
    )
    distinct_windows = windows.withColumns(symbols).filter(~col("names") | has_name)
    return distinct_windows.withColumns(
        {"window": window_hash, "slot_run": when(is_slot_only, template_hash)}
    )


def _slice_window(array_col: str) -> Column:
    return F.slice(array_col, col("place") + 1, col("width"))


def _token_pairs() -> Column:
    """Return the item position and the expected and found values of each token in a matching window."""

    def build_pair(token: Column, offset: Column) -> Column:
        return struct(
            (col("item_place") + offset).alias("token_no"),
            get("slots", offset).alias("slot"),
            get("values", offset).alias("expected"),
            xxhash64(token).alias("found"),
        )

    return transform("tokens", build_pair)
