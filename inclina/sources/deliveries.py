"""Line-level validation and type casting of delivered files.

A delivery is a ``(file_name, line_no, raw_line)`` table of unquoted TSV files. Each file has its
own header, so column order may vary between files. Invalid records are retained: every record gets
a ``status`` of ``ok``, ``superseded``, or the name of the first check it fails.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    when,
    zeroifnull,
)

from inclina.operators.joins import salted_join
from inclina.schema import (
    CHANNEL_COL,
    FLAG,
    EVENT_LABEL_COL,
    PROFILE_COLUMNS,
    EVENT_TIME_COL,
    USER_ID_COL,
)
from inclina.session import checkpoint
from inclina.sources.inputs import NUMERIC_NULL_VALUES

LINE_KEY = ("file_name", "line_no")
VALID_STATUSES = ("ok", "superseded")

# Above this file count, headers use a shuffle join, salted to handle skew from large files.
_MAX_BROADCAST_HEADERS = 200_000

_INTEGER_PATTERN = r"-?[0-9]{1,18}"
_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


class FieldRule(NamedTuple):
    """A field's expected type and format, and the status assigned when validation fails."""

    status: str
    data_type: str
    pattern: str
    missing: tuple[str, ...] = ()

    def value(self, raw_col: str) -> str:
        """Build SQL that casts the field, returning null if it is missing or malformed."""
        cast_sql = f"try_cast({raw_col} AS {self.data_type})"
        is_finite_sql = (
            f"abs({cast_sql}) < double('inf')" if self.data_type == "double" else "true"
        )
        return f"if({_full_match_sql(raw_col, self.pattern)} AND {is_finite_sql}, {cast_sql}, NULL)"

    def is_missing(self, raw_col: str) -> str:
        """Build a SQL predicate that checks whether the field is an allowed null token."""
        predicate = " OR ".join(f"{raw_col} = '{token}'" for token in self.missing)
        return f"({predicate or 'false'})"


class FileLayout(NamedTuple):
    """Column rules for a file type, in validation order. Header names are uppercase."""

    rules: dict[str, FieldRule]
    one_line_per_user: bool


_USER_ID_RULE = FieldRule("usrid", "bigint", "[0-9]{1,18}")
NUMBER_RULE = FieldRule("number", "double", _DECIMAL_PATTERN, NUMERIC_NULL_VALUES)

EVENT_LAYOUT = FileLayout(
    {
        USER_ID_COL: _USER_ID_RULE,
        EVENT_LABEL_COL: FieldRule("label", "string", "(?s).+", missing=("",)),
        EVENT_TIME_COL: FieldRule(
            "time", "timestamp_ntz", _TIMESTAMP_PATTERN, missing=("",)
        ),
        CHANNEL_COL: FieldRule("channel", "int", "-?[0-9]{1,9}", missing=("",)),
    },
    one_line_per_user=False,
)
PROFILE_LAYOUT = FileLayout(
    {USER_ID_COL: _USER_ID_RULE, **dict.fromkeys(PROFILE_COLUMNS, NUMBER_RULE)},
    one_line_per_user=True,
)
LABEL_LAYOUT = FileLayout(
    {USER_ID_COL: _USER_ID_RULE, FLAG: FieldRule("flag", "int", "[01]")},
    one_line_per_user=True,
)


def validate_lines(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Return each non-empty data line with its raw text, status and, if valid, typed values.

    The result is checkpointed because callers read both the accepted and the rejected rows.
    """
    rules = layout.rules
    positions_sql = ", ".join(
        f"int(array_position(header, '{name.upper()}')) - 1" for name in rules
    )
    headers_df = parse_headers(lines_df).selectExpr(
        "file_name", "size(header) AS width", f"array({positions_sql}) AS places"
    )
    failure_cases = [
        ("places IS NULL OR array_contains(places, -1)", "header"),
        ("size(fields) != width", "fields"),
    ]
    for name, rule in rules.items():
        failure_cases.append(
            (f"{name} IS NULL AND NOT {rule.is_missing(f'{name}_text')}", rule.status)
        )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{status}'" for condition, status in failure_cases
    )
    validated_df = checkpoint(
        _with_headers(parse_records(lines_df), headers_df)
        .selectExpr(
            "*",
            *(f"get(fields, places[{i}]) {name}_text" for i, name in enumerate(rules)),
        )
        .selectExpr(
            "*",
            *(f"{rule.value(f'{name}_text')} {name}" for name, rule in rules.items()),
        )
        .selectExpr("*", f"CASE {when_clauses} ELSE 'ok' END status")
        .selectExpr(
            *LINE_KEY,
            "raw_line",
            "status",
            *(f"if(status = 'ok', {n}, NULL) {n}" for n in rules),
        )
    )
    return (
        checkpoint(_mark_superseded(validated_df))
        if layout.one_line_per_user
        else validated_df
    )


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the file name, line number and typed values of rows with status ``ok``."""
    return validated_df.filter(col("status") == "ok").drop("raw_line", "status")


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the file name, line number, reason and raw text of rows that failed validation."""
    rejected_df = validated_df.filter(~col("status").isin(*VALID_STATUSES))
    return rejected_df.select(*LINE_KEY, col("status").alias("reason"), "raw_line")


def infer_schemas(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type and count present and missing values per file and column."""
    headers_df = parse_headers(lines_df)
    field_counts_df = headers_df.select("file_name", size("header").alias("width"))
    is_present = ~expr(NUMBER_RULE.is_missing("text"))
    # The type names sort alphabetically from narrowest to widest, so max() gives the common type.
    narrowest_type = expr(
        f"""CASE WHEN {_full_match_sql("text", _INTEGER_PATTERN)} THEN 'bigint'
                 WHEN {_full_match_sql("text", _DECIMAL_PATTERN)} THEN 'double' ELSE 'string' END"""
    )
    field_stats_df = (
        _with_headers(parse_records(lines_df), field_counts_df)
        .filter(size("fields") == col("width"))
        .select("file_name", posexplode("fields").alias("position", "text"))
        .groupBy("file_name", "position")
        .agg(
            F.max(when(is_present, narrowest_type)).alias("inferred_type"),
            count_if(is_present).alias("present_values"),
            count_if(~is_present).alias("missing_values"),
        )
    )
    return (
        headers_df.select(
            "file_name", posexplode("header").alias("position", "field_name")
        )
        .join(field_stats_df, ["file_name", "position"], "left")
        .select(
            "file_name",
            (col("position") + 1).alias("field_no"),
            "field_name",
            coalesce("inferred_type", lit("string")).alias("inferred_type"),
            *(
                zeroifnull(name).alias(name)
                for name in ("present_values", "missing_values")
            ),
        )
    )


def _full_match_sql(col_name: str, pattern: str) -> str:
    return rf"{col_name} RLIKE r'\A(?:{pattern})\z'"


def parse_headers(lines_df: DataFrame, separator: str = "\t") -> DataFrame:
    """Split each file's first line into column names and return ``(file_name, header)``."""
    text = regexp_replace("raw_line", r"\A\x{FEFF}|\r\z", "")
    return lines_df.filter("line_no = 1").select(
        "file_name", split(text, separator).alias("header")
    )


def parse_records(lines_df: DataFrame, separator: str = "\t") -> DataFrame:
    """Split each non-empty line after the header into a ``fields`` array."""
    records_df = lines_df.filter((col("line_no") > 1) & ~col("raw_line").isin("", "\r"))
    text = expr(
        r"if(endswith(raw_line, '\r'), left(raw_line, length(raw_line) - 1), raw_line)"
    )
    return records_df.withColumn("fields", split(text, separator))


def _with_headers(records_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    if headers_df.count() <= _MAX_BROADCAST_HEADERS:
        return records_df.join(broadcast(headers_df), "file_name", "left")
    return salted_join(records_df, headers_df, "file_name", how="left")


def _mark_superseded(validated_df: DataFrame) -> DataFrame:
    """Mark all but the last valid line for each user as ``superseded``.

    Rejected lines have a null user ID, so they bypass the join to avoid skew on the null key.
    """
    line_key = struct(*LINE_KEY)
    is_valid = col("status") == "ok"
    valid_df = validated_df.filter(is_valid)
    latest_df = valid_df.groupBy(USER_ID_COL).agg(F.max(line_key).alias("last"))
    status = when(line_key == col("last"), "ok").otherwise("superseded")
    marked_df = (
        salted_join(valid_df, latest_df, USER_ID_COL)
        .withColumn("status", status)
        .select(validated_df.columns)
    )
    return marked_df.union(validated_df.filter(~is_valid))
