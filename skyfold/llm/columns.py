"""Small column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

#: A word is a run of characters other than space, tab, line feed, vertical tab,
#: form feed and carriage return: the white space that ``bytes.split`` splits on.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Characters of text that are held with their results as Python objects at once.
_AT_ONCE = 1 << 20


def read_table(spark, base_dir: str, name: str) -> DataFrame:
    """One input table of the folder, by any path that Spark can read."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the same with underscores before it where ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def replace_columns(df: DataFrame, new: dict[str, Column]) -> DataFrame:
    """``df`` with the new columns last; a column that had one of their names is replaced.

    Names compare as Spark compares them, without regard to case.
    """
    taken = {name.lower() for name in new}
    kept = [F.col(f"`{c.replace('`', '``')}`") for c in df.columns if c.lower() not in taken]
    return df.select(*kept, *[column.alias(name) for name, column in new.items()])


def per_texts(function: Callable[[list[str]], pa.Array], kind: T.DataType) -> Callable[[Column], Column]:
    """A column function that calls ``function`` on some texts of an Arrow batch at a time.

    ``function`` takes a list of texts (a null arrives as the empty text) and
    returns an array of as many values of type ``kind``.
    """
    def apply(texts: pa.Array) -> pa.Array:
        # Packed now and then, so that Python objects never pile up for a whole batch.
        done, some, held = [], [], 0
        for text in texts:
            some.append(text.as_py() or "")
            held += len(some[-1])
            if held > _AT_ONCE:
                done.append(function(some))
                some, held = [], 0
        return pa.concat_arrays([*done, function(some)])

    return arrow_udf(apply, kind)


def per_text(function: Callable[[str], tuple], **fields: T.DataType) -> Callable[[Column], Column]:
    """A column function that calls ``function`` on each text of an Arrow batch.

    ``function`` takes one text (a null arrives as the empty text) and returns
    one value for each of ``fields``; the column is a struct of them.
    """
    arrow = [(name, to_arrow_type(field)) for name, field in fields.items()]

    def packed(texts: list[str]) -> pa.Array:
        columns = [[] for _ in arrow]
        for text in texts:
            for column, value in zip(columns, function(text)):
                column.append(value)
        return pa.StructArray.from_arrays(
            [pa.array(column, of) for column, (_, of) in zip(columns, arrow)], fields=[pa.field(*f) for f in arrow])

    return per_texts(packed, T.StructType([T.StructField(name, field) for name, field in fields.items()]))
