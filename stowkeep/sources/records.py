"""Parse delimited records whose quoted fields may span multiple lines.

Spark's CSV source reads a multiline file in a single task, and one file may hold most of the data.
To avoid that skew, records are assembled from numbered lines and then split into fields.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    explode,
    isnotnull,
    last,
    lead,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sequence,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from stowkeep.functions.measures import integer_divide
from stowkeep.operators.ordering import with_running_aggregate
from stowkeep.sinks.scratch import materialize
from stowkeep.sources.lines import strip_carriage_return

_LINES_PER_BLOCK = 100_000
_LINE_KEY = ["name", "line_no"]

# Matches the content of a quoted field. Possessive quantifiers avoid a regex stack overflow.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


def assemble_records(
    lines: DataFrame, separator: str, single_line_fields: int = 0
) -> DataFrame:
    """Assemble `read_numbered_lines` output into non-empty records with their starting `line_no`.

    Each line is classified independently by whether it can open, continue or close a multiline
    record. An opening line is paired with the next non-continuation line, and only if that line
    closes the record. A line truncated inside quotes therefore stays a separate record and does
    not corrupt others. The first `single_line_fields` fields never contain a line break.
    """
    lines = materialize(lines)
    boundaries = _find_record_boundaries(lines, separator, single_line_fields)
    if not boundaries.where("opens").isEmpty():
        span_lines = _find_multiline_spans(boundaries).withColumn(
            "line_no", explode(sequence("first", "last"))
        )
        span_lines = materialize(span_lines.select(*_LINE_KEY, "first"))
        text = array_join(
            array_sort(collect_list(struct("line_no", "line")))["line"], "\n"
        )
        multiline_records = (
            lines.join(span_lines, _LINE_KEY).groupBy("name", "first").agg(text)
        )
        lines = (
            lines.join(span_lines, _LINE_KEY, "left_anti")
            .select(*_LINE_KEY, "line")
            .union(multiline_records)
        )
    records = lines.select(
        *_LINE_KEY, strip_carriage_return(col("line")).alias("record")
    )
    return records.where(col("record") != "")


def parse_tsv_record(record: Column) -> Column:
    """Split a TSV record into fields. A field is quoted only if it starts with a quote."""
    terminated = concat(record, lit("\t"))
    field_pattern = lit(rf'\G(?:"({_QUOTED_CONTENT_PATTERN})"?)?([^\t]*+)\t')
    unquoted = zip_with(
        regexp_extract_all(terminated, field_pattern, 1),
        regexp_extract_all(terminated, field_pattern, 2),
        lambda quoted, plain: concat(replace(quoted, lit('""'), lit('"')), plain),
    )
    return when(record.contains('"'), unquoted).otherwise(split(record, "\t"))


def format_tsv_record(fields: Column) -> Column:
    """Format fields as a TSV record with minimal quoting. A single empty field is quoted."""

    def quote_if_needed(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike('[\t"\r\n]'), quoted).otherwise(field)

    return regexp_replace(
        array_join(transform(fields, quote_if_needed), "\t"), r"\A\z", '""'
    )


def _find_record_boundaries(
    lines: DataFrame, separator: str, single_line_fields: int
) -> DataFrame:
    """Return non-continuation lines, flagged by whether each `opens` or `closes` a record."""
    field = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^"{separator}]*+)'
    continuation = rf'\A{_QUOTED_CONTENT_PATTERN}(?:"{separator}(?:{field}{separator})*+"{_QUOTED_CONTENT_PATTERN})*+'
    opening = rf'\A(?:{field}{separator}){{{single_line_fields},}}+"{_QUOTED_CONTENT_PATTERN}\z'
    closing = rf'{continuation}"(?:{separator}{field})*+\r?\z'
    line = col("line")
    return lines.where(line.contains('"') & ~line.rlike(rf"{continuation}\z")).select(
        *_LINE_KEY,
        line.rlike(opening).alias("opens"),
        line.rlike(closing).alias("closes"),
    )


def _find_multiline_spans(boundaries: DataFrame) -> DataFrame:
    """Return the `first` and `last` line numbers of each multiline record.

    A chain is a run of boundary lines, usually two, where each can close what the previous opens.
    An odd-length chain has a truncated line: the last if it can open a record, otherwise the first.
    """
    ends_chain = (~col("opens")).cast("int")
    starts_chain = (~col("closes")).cast("int")
    chained = with_running_aggregate(
        boundaries,
        "n_breaks",
        F.sum,
        starts_chain + ends_chain,
        group=["name"],
        block=integer_divide(col("line_no"), _LINES_PER_BLOCK),
        order=["line_no"],
    )
    chain_window = Window.partitionBy("name", col("n_breaks") - ends_chain).orderBy(
        "line_no"
    )
    full_window = chain_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    parity_offset = when(last("opens").over(full_window), 0).otherwise(
        count("*").over(full_window)
    )
    return chained.select(
        "name",
        col("line_no").alias("first"),
        lead("line_no").over(chain_window).alias("last"),
        ((row_number().over(chain_window) + parity_offset) % 2 == 1).alias("is_opener"),
    ).where(col("is_opener") & isnotnull("last"))
