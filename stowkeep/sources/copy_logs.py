"""CSV parsing and formatting for copy logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    from_csv,
    inline,
    isnotnull,
    isnull,
    lit,
    replace,
    struct,
    to_csv,
)
from pyspark.sql.types import StructType

from stowkeep.sinks.files import CSV_DIALECT, TIME_FORMAT
from stowkeep.sources.lines import quote_count, read_numbered_lines
from stowkeep.sources.records import assemble_records
from stowkeep.sources.schemas import LOG_LINE_KEY, SCHEMAS

# Maps copy log header fields to table column names.
LOG_FIELDS = {
    "Source": "source",
    "Destination": "destination",
    "Start": "started_at",
    "End": "ended_at",
    "Md5": "md5",
    "UploadId": "upload_id",
    "Source Size": "source_size",
    "Bytes Transferred": "bytes_transferred",
    "Result": "result",
    "Description": "description",
}
LOG_HEADER = ",".join(LOG_FIELDS)


def format_log_record() -> Column:
    """Serialize a row's ten log fields as a CSV record."""
    options = {**CSV_DIALECT, "timestampFormat": TIME_FORMAT, "emptyValue": ""}
    return to_csv(struct(*LOG_FIELDS.values()), options)


def read_copy_logs(
    spark: SparkSession, folder: str, pattern: str = "*.csv"
) -> DataFrame:
    """Read all logs in a directory using the column types of the `copy_log` table.

    `log_name` is the log's path relative to `folder`, `line_no` is the record's starting line,
    and `record` is its raw text. `is_broken` flags records that are malformed or missing a
    destination or result. The header row is optional.
    """
    records_df = assemble_records(
        read_numbered_lines(spark, folder, pattern), ",", single_line_fields=2
    )
    schema = StructType([SCHEMAS["copy_log"][column] for column in LOG_FIELDS.values()])
    options = {**CSV_DIALECT, "columnNameOfCorruptRecord": "malformed"}
    fields = from_csv("record", schema.add("malformed", "string").toDDL(), options)
    is_truncated = (
        (quote_count("record") % 2 == 1) | isnull("destination") | isnull("result")
    )
    return (
        records_df.where(replace("record", lit('"'), lit("")) != LOG_HEADER)
        .withColumnRenamed("name", "log_name")
        .select(*LOG_LINE_KEY, inline(array(fields)), "record")
        .withColumn("is_broken", isnotnull("malformed") | is_truncated)
        .drop("malformed")
    )
