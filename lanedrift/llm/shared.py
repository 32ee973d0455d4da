"""Helpers the corpus operators share: white-space words and tables written to the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanedrift.session import checkpoint_dir

# The six ASCII white-space characters that end a word.
SPACES = " \t\n\x0b\f\r"
SPACE_PATTERN = "[\\x20\\x09-\\x0D]+"


def words(text: Column) -> Column:
    """The maximal runs of other characters between white space; null or blank text has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_PATTERN, -1))


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that does not exist yet, in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` computed once into a new table in the shared checkpoint folder, and read back.

    Later jobs read the table instead of recomputing its input, also after an
    executor is lost.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def spread_bits(value: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each unsigned 64-bit value."""
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


def slices(batches: Iterator[pd.DataFrame], column: str, characters: int = 2_000_000) -> Iterator[pd.DataFrame]:
    """The rows of all batches in smaller frames of about so many characters in ``column``; a longer text comes alone."""
    for batch in batches:
        ends = batch[column].str.len().fillna(0).cumsum().to_numpy(dtype=np.int64)
        for _, part in batch.groupby(ends // characters, sort=False):
            yield part.reset_index(drop=True)
