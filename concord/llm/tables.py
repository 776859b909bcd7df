"""Helpers shared by the operators: intermediate tables, free column names, batch sizes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from concord.session import configure, run_folder

# Rows per Arrow batch sent to Python. Texts can be long, so a batch holds few of them.
ARROW_BATCH_ROWS = 256


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings and small Arrow batches."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_BATCH_ROWS))
    return spark


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return it as read from there.

    Later stages then read the files, so a lost executor costs no recomputation
    of what led to them, and Spark knows the table's size when it plans joins.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def column(name: str) -> str:
    """A column name quoted for use in expressions, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def with_text_columns(df: DataFrame, text: str, fields: pa.Schema,
                      start: Callable[[], Callable[[list[bytes]], list]], keep_text: bool = True) -> DataFrame:
    """``df`` with columns that Python works out from the texts, batch by batch.

    Each task calls ``start`` once; what that returns gets a batch's texts in
    UTF-8 (NULL as empty) and gives the values of each of ``fields``.  Columns
    of the same names are replaced.
    """
    new = {name.lower() for name in fields.names}
    kept = [c for c in df.columns if c.lower() not in new and (keep_text or c != text)]
    schema = df.select(*[column(c) for c in kept]).schema
    for field in fields:
        schema = schema.add(field.name, from_arrow_type(field.type))

    def worked_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text)).cast(pa.binary()).to_pylist()
            values = work([t or b"" for t in texts])
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(batch.schema.get_field_index(c)) for c in kept],
                 *[pa.array(v, f.type) for v, f in zip(values, fields)]], [*kept, *fields.names])

    return df.select(*[column(c) for c in dict.fromkeys([*kept, text])]).mapInArrow(worked_out, schema)


def smallest_reached(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` items, the smallest one that it reaches over the links from ``a`` to ``b`` and back."""
    label = np.arange(count)
    while True:
        best = label.copy()
        np.minimum.at(best, a, label[b])
        np.minimum.at(best, b, label[a])
        best = best[best]
        if (best == label).all():
            return label
        label = best
