"""Schemas and readers for the training corpus tables."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from docloom.sources.files import Folder
from docloom.sources.tables import create_small_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

log = logging.getLogger(__name__)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table. If it is missing, log a warning and return an empty DataFrame."""
    if Folder(spark, data_dir).exists("labels.parquet"):
        return read_corpus_table(spark, data_dir, "labels")
    log.warning("%s has no labels, so only the fixed quality rules apply", data_dir)
    return create_small_df(spark, [], SCHEMAS["labels"])


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``). Only the driver needs the file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
