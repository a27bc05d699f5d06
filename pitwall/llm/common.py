"""Shared helpers of the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from pitwall.session import fresh_folder, fresh_name

# Words are runs of characters other than ASCII white space; bytes.split() cuts UTF-8 text the same way.
SPACE_CLASS = "[\\x20\\x09-\\x0D]+"


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts lineage: a lost executor re-reads files instead of repeating the work,
    and values that are not reproducible (row positions, file names) stay fixed.
    """
    return Stored(df, purpose).rows


class Stored:
    """A table written like :func:`store` does, in a new folder that can be removed once nothing reads it."""

    def __init__(self, df: DataFrame, purpose: str, grouped_by: str | None = None) -> None:
        """With ``grouped_by``, rows are stored in buckets of that column, and grouping by it does not move them again."""
        spark: SparkSession = df.sparkSession
        self._folder, self._table = fresh_folder(spark, purpose), None
        if grouped_by:
            self._table = fresh_name("stored")
            df.write.format("parquet").option("path", self._folder).bucketBy(partitions_for(spark), grouped_by).saveAsTable(self._table)
            self.rows = spark.table(self._table)
        else:
            df.write.parquet(self._folder)
            self.rows = spark.read.schema(df.schema).parquet(self._folder)

    def remove(self) -> None:
        spark = self.rows.sparkSession
        if self._table:
            spark.sql(f"DROP TABLE {self._table}")
        folder = spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def free_name(df: DataFrame, name: str) -> str:
    """``name`` after as many underscores as it takes to clash with no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while (name := f"_{name}").lower() in taken:
        pass
    return name


def pack(values: np.ndarray) -> bytes:
    """Whole numbers in as many bytes as the largest needs, compressed byte by byte."""
    size = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    return bytes([size]) + zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, :data[0]] = planes.T
    return values.view("<u8").ravel()


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column, NULL as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def partitions_for(spark: SparkSession) -> int:
    """How many tasks a keyed exchange is dealt to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
