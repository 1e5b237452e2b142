"""Column expressions for parsing storage paths and naming the files that a move produces.

Paths are treated as literal strings, with no trimming, case folding or wildcard expansion.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    endswith,
    instr,
    left,
    length,
    lit,
    octet_length,
    overlay,
    regexp_replace,
    replace,
    split,
    startswith,
    substr,
    substring_index,
    transform,
    try_url_decode,
    url_encode,
    when,
)

SCHEME = "gs://"

# Files that the workflow engine writes alongside the outputs of every task.
SYSTEM_FILE_NAMES = (
    "stderr",
    "stdout",
    "script",
    "memory_retry_rc",
    "rc",
    "output",
    "gcs_delocalization.sh",
    "gcs_localization.sh",
    "gcs_transfer.sh",
)

# File name suffixes for copy logs, restored-file logs, removal lists and bucket listings.
COPY_LOG_SUFFIX = ".gsutil_copy_log.csv"
RESTORED_LOG_SUFFIX = ".restored.csv"
REMOVAL_LIST_SUFFIX = ".files_to_remove.txt"
LISTING_SUFFIX = ".bucket_contents.tsv"

_NAME_ESCAPES = {
    r"\+": "%20",
    r"\*": "%2A",
    r"\A\.": "%2E",
    r"\A_": "%5F",
    r"\A\z": "%",
    ".{180}": "$0~/~",
}


def is_storage_path(text: Column | str) -> Column:
    """Check whether the text starts with `gs://` (case-sensitive)."""
    return startswith(text, lit(SCHEME))


def without_scheme(text: Column | str) -> Column:
    """Remove every `gs://`, since users specify buckets both with and without the scheme."""
    return replace(text, lit(SCHEME), lit(""))


def storage_path(root: Column | str, *segments: Column | str) -> Column:
    """Build `gs://root/segment/...`, or return null if any part is null."""
    return concat(
        lit(SCHEME), root, *(concat(lit("/"), segment) for segment in segments)
    )


def bucket_of(path: Column | str) -> Column:
    """Return the bucket of `gs://bucket` or `gs://bucket/name`, or null if not a storage path."""
    root = substring_index(path, "/", 3)
    return when(is_storage_path(path), substr(root, lit(len(SCHEME) + 1)))


def object_name(path: Column | str) -> Column:
    """Return the object name, which is everything after `gs://bucket/`."""
    return substr(path, length(substring_index(path, "/", 3)) + 2)


def path_segment(path: Column | str, position: int) -> Column:
    """Return the slash-delimited segment at 1-based `position`, or the last if there are fewer."""
    return base_name(substring_index(path, "/", position))


def base_name(path: Column | str) -> Column:
    """Return the text after the last slash, which is empty for a folder marker."""
    return substring_index(path, "/", -1)


def file_type(path: Column | str) -> Column:
    """Return the extension after the last dot, or the whole base name if it has no dot."""
    return substring_index(base_name(path), ".", -1)


def has_file_type(path: Column | str, extensions: Iterable[str]) -> Column:
    """Check whether the file type is one of `extensions`, which may have leading dots."""
    return file_type(path).isin([extension.lstrip(".") for extension in extensions])


def is_log(path: Column | str) -> Column:
    """Check whether the path ends in `log`, with or without a dot, or is a system file."""
    return endswith(path, lit("log")) | base_name(path).isin(*SYSTEM_FILE_NAMES)


def slash_count(path: Column | str) -> Column:
    """Count the slashes in the path, including the two in `gs://`."""
    return octet_length(path) - octet_length(replace(path, lit("/"), lit("")))


def parent_folder(path: Column | str) -> Column:
    """Return the path up to and including its last slash. A folder marker is its own parent."""
    return left(path, length(path) - length(base_name(path)))


def folder_prefix(path: Column | str, n_slashes: Column | str) -> Column:
    """Return the prefix through the first `n_slashes` slashes. Requires at least that many."""
    return concat(call_function("substring_index", path, lit("/"), n_slashes), lit("/"))


def copy_log_name(source: Column | str, destination: Column | str) -> Column:
    """Build the log name for a copy between two roots. Only the first slash becomes a dot."""
    stem = concat(source, lit("-to-"), destination)
    slash_pos = instr(stem, "/")
    dotted_stem = when(slash_pos > 0, overlay(stem, lit("."), slash_pos)).otherwise(
        stem
    )
    return concat(dotted_stem, lit(COPY_LOG_SUFFIX))


def restore_log_name(bucket: Column | str, archive: Column | str) -> Column:
    """Build the log name for restoring a bucket from an archive. Slashes are preserved."""
    return concat(bucket, lit("-from-"), archive, lit(COPY_LOG_SUFFIX))


def removal_list_name(namespace: Column | str, name: Column | str) -> Column:
    """Build the file name for a workspace's list of deletion candidates."""
    return concat(namespace, lit("."), name, lit(REMOVAL_LIST_SUFFIX))


def listing_name(namespace: Column | str, name: Column | str) -> Column:
    """Build the file name for a workspace's bucket listing, encoding spaces in `name` as `%20`."""
    escaped = replace(name, lit(" "), lit("%20"))
    return concat(namespace, lit("."), escaped, lit(LISTING_SUFFIX))


def escaped_name(text: Column | str) -> Column:
    """Escape text into a file name that is valid on any store and not treated as hidden.

    Plain names are unchanged. Special characters are percent-encoded, an empty string becomes
    `%`, and long names are split across subfolders.
    """
    name = url_encode(text)
    for pattern, replacement in _NAME_ESCAPES.items():
        name = regexp_replace(name, pattern, replacement)
    return name


def unescape_names(path: Column | str) -> Column:
    """Decode a path built from `escaped_name` segments into an array of the original strings."""
    segments = split(regexp_replace(path, r"~/~|(?<![^/])%(?![^/])", ""), "/")
    return transform(
        segments, lambda segment: coalesce(percent_decode(segment), segment)
    )


def percent_decode(text: Column | str) -> Column:
    """Decode `%XX` escapes. Unlike form decoding, this preserves `+`."""
    return try_url_decode(replace(text, lit("+"), lit("%2B")))
