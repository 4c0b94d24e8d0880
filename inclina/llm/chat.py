"""Format conversations of typed content parts as training text with a loss mask, in pure Spark SQL.

A turn is rendered as ``<|turn|>role<|says|>content<|end|>``. Its parts are joined with newlines,
and each attachment is replaced by a placeholder for its type. To prevent marker injection, roles
and texts are escaped: backslashes are doubled, and a backslash is inserted after the first
character of each control string.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    isnull,
    length,
    lit,
    posexplode_outer,
    regexp_replace,
    replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from inclina.llm.intermediates import id_list

CONV_ID = "conv_id"
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

TURN = "<|turn|>"
SAYS = "<|says|>"
END = "<|end|>"
# The prefix of all our markers, plus the control strings of common tokenizers and chat templates.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "<unk>", "[INST]", "[/INST]")


def text_parts(text: Column | str) -> Column:
    """Build the parts array for a turn that contains only ``text``."""
    text = col(text) if isinstance(text, str) else text
    return array(_part_struct({"type": lit("text"), "text": text}))


def escape(text: Column) -> Column:
    """Escape backslashes and control strings. Null becomes an empty string."""
    text = replace(coalesce(text, lit("")), lit("\\"), lit("\\\\"))
    for control in CONTROL_STRINGS:
        text = replace(text, lit(control), lit(f"{control[0]}\\{control[1:]}"))
    return text


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, r"\\(.)", "$1")


@dataclass(frozen=True)
class PartVisitor:
    """Renders each part type to its output text (``piece``) and expanded token count (``tokens``).

    To support another type, subclass and add a ``visit_<type>`` method. An attachment whose size is
    missing or not positive counts as one patch, second or page.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part type, treating null as text and unknown types as generic files."""
        part_type = coalesce(part["type"], lit("text"))
        cases = (
            when(part_type == name.removeprefix("visit_"), getattr(self, name)(part))
            for name in dir(self)
            if name.startswith("visit_")
        )
        return coalesce(*cases, self.visit_file(part))

    def visit_text(self, part: Column) -> Column:
        return _rendered_part_struct("text", escape(part["text"]), lit(None), lit(0))

    def visit_image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            _ceil_or_one(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self.placeholder("image", part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        return self.placeholder(
            "audio", part, _ceil_or_one(part["seconds"]) * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> Column:
        return self.placeholder(
            "document", part, _ceil_or_one(part["pages"]) * self.tokens_per_page
        )

    def visit_file(self, part: Column) -> Column:
        return self.placeholder("file", part, lit(1))

    def placeholder(self, part_type: str, part: Column, n_tokens: Column) -> Column:
        """Render an attachment as the placeholder for its type."""
        return _rendered_part_struct(
            part_type, lit(f"<|{part_type}|>"), part["uri"], n_tokens
        )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_segment: int = 128,
) -> DataFrame:
    """Format ``(conv_id, turn, role, parts)`` into one row per conversation and ``segment``.

    A segment covers ``turns_per_segment`` turn numbers, so a very long conversation is spread over
    many rows and tasks. Concatenating them in ``segment`` order reconstructs it. Each row has:

    - ``formatted``: the rendered text;
    - ``loss_spans``: 0-based ``start`` and ``length``, in characters, of each text part from
      ``trained_role``;
    - ``attachments``: ``type``, ``uri``, ``start`` and ``tokens`` of each placeholder, in order;
    - ``attachment_tokens``: the total token count of the attachments.

    Duplicate rows are kept, and ties on turn number are ordered by role, then content. Rows with a
    null turn number come last, in a null segment, and rows with a null ``conv_id`` form a single
    conversation. A null role, text or parts array is treated as empty. Other columns are ignored.
    """
    rendered_turns = turns.select(
        CONV_ID,
        expr(f"turn div {turns_per_segment}").alias("segment"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce(transform("parts", visitor.visit), array()).alias("flat"),
    )
    is_text = col("part.type") == "text"
    span = struct("start", length("part.piece").cast("long").alias("length"))
    attachment = struct("part.type", "part.uri", "start", "part.tokens")
    part = struct(
        "start",
        "written",
        when(is_text & (col("role") == trained_role), span).alias("loss_span"),
        when(~is_text, attachment).alias("attachment"),
    )
    segments = (
        _explode_parts_with_offsets(rendered_turns)
        .groupBy(CONV_ID, "segment")
        .agg(sort_array(collect_list(part)).alias("parts"))
    )
    attachments = array_compact("parts.attachment")
    return segments.select(
        CONV_ID,
        "segment",
        array_join("parts.written", "").alias("formatted"),
        array_compact("parts.loss_span").alias("loss_spans"),
        attachments.alias("attachments"),
        _total(attachments["tokens"]).alias("attachment_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into the ``role`` and ``text`` of each turn."""
    raw_turns = split(formatted, rf"\Q{END}\E")

    def parse_turn(raw_turn: Column) -> Column:
        role = substring_index(substring_index(raw_turn, SAYS, 1), TURN, -1)
        text = substring_index(raw_turn, SAYS, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(F.filter(raw_turns, lambda raw_turn: raw_turn != ""), parse_turn)


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate and unescape the text covered by ``loss_spans``."""
    span_texts = transform(
        loss_spans, lambda span: formatted.substr(span["start"] + 1, span["length"])
    )
    return unescape(array_join(span_texts, ""))


def audit_conversations(segments: DataFrame) -> DataFrame:
    """Aggregate formatted segments into one row of counts and digests per conversation.

    ``turns_sha256`` hashes role, newline, text, newline for each turn, and ``loss_sha256`` hashes
    the text in the loss spans. Single-segment conversations are hashed before aggregation. ``sha2``
    is not incremental, so unlike formatting, this step collects the full text of a multi-segment
    conversation into one row.
    """

    def compute_digests(lines: Column, masked: Column) -> Column:
        return struct(
            sha2(lines, 256).alias("turns_sha256"),
            length(masked).cast("long").alias("loss_chars"),
            sha2(masked, 256).alias("loss_sha256"),
        )

    segment_counts = segments.groupBy(col(CONV_ID).alias("divided")).count()
    multi_segment_ids = id_list(segment_counts.filter(col("count") > 1))
    joined = segments.join(
        multi_segment_ids, col(CONV_ID).eqNullSafe(col("divided")), "left"
    )
    parsed = joined.withColumns(
        {"turns": parse_turns(col("formatted")), "alone": isnull("count")}
    )
    lines = transform(
        "turns", lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    lines, masked = array_join(lines, ""), masked_text(
        col("formatted"), col("loss_spans")
    )
    chunk = struct(
        isnull("segment"), "segment", lines.alias("lines"), masked.alias("masked")
    )
    conversations = parsed.groupBy(CONV_ID).agg(
        F.sum(size("turns")).alias("n_turns"),
        F.max(when(col("alone"), compute_digests(lines, masked))).alias("digests"),
        sort_array(collect_list(when(~col("alone"), chunk))).alias("pieces"),
        F.sum(length("formatted")).alias("formatted_chars"),
        F.sum("attachment_tokens").alias("attachment_tokens"),
    )
    digests = compute_digests(
        array_join("pieces.lines", ""), array_join("pieces.masked", "")
    )
    return conversations.withColumn("digests", coalesce("digests", digests)).select(
        CONV_ID, "n_turns", "digests.*", "formatted_chars", "attachment_tokens"
    )


def _part_struct(values: Mapping[str, Column]) -> Column:
    fields = (
        values.get(n, lit(None)).cast(dtype).alias(n)
        for n, dtype in PART_FIELDS.items()
    )
    return struct(*fields)


def _rendered_part_struct(
    part_type: str, text: Column, uri: Column, n_tokens: Column
) -> Column:
    return struct(
        text.alias("piece"),
        lit(part_type).alias("type"),
        uri.cast("string").alias("uri"),
        n_tokens.cast("long").alias("tokens"),
    )


def _explode_parts_with_offsets(turns: DataFrame) -> DataFrame:
    """Explode turns into one row per ``part``, with its rendered text and character offset.

    ``written`` is the text including markers, and ``start`` is the offset of ``part.piece`` within
    the segment. A turn without parts produces one null part, so its markers are still emitted.
    """
    window = Window.partitionBy(CONV_ID, "segment")
    turn_no = row_number().over(window.orderBy("turn", "role", "flat"))
    numbered = turns.withColumns({"turn_no": turn_no, "last_part_no": size("flat") - 1})
    parts = numbered.select(
        "*", posexplode_outer("flat").alias("part_no", "part")
    ).drop("flat")

    turn_header = concat(lit(TURN), escape(col("role")), lit(SAYS))
    prefix = when(col("part_no") > 0, "\n").otherwise(turn_header)
    suffix = when(col("part_no") < col("last_part_no"), "").otherwise(END)
    wrapped = parts.withColumns(
        {"before": prefix, "rest": concat_ws("", "part.piece", suffix)}
    )
    running_window = window.orderBy("turn_no", "part_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    end_offset = F.sum(length("before") + length("rest")).over(running_window)
    rendered = concat("before", "rest")
    return wrapped.withColumns(
        {"start": end_offset - length("rest"), "written": rendered}
    )


def _total(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _ceil_or_one(value: Column) -> Column:
    return when((value > 0) & (value < 2**31), ceil(value)).otherwise(1)
