"""Input table loading, tokenizer paths and constants shared by the queries and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CONTEXT_TOKENS = 2048
COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to `filename` in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename))
