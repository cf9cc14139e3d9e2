"""Running a Python scorer over a text column in bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text handed to a scorer at once; a single longer text is handed over alone.
SLICE_BYTES = 1_000_000

#: Takes texts ('' for NULL) and returns one sequence per output field.
Scorer = Callable[[list[str]], dict[str, Sequence]]


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, cut so that each piece holds about ``limit`` bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size + 1
    if start < len(sizes):
        yield batch.slice(start)


def annotate(docs: DataFrame, text_col: str, name: str, fields: str, make: Callable[[], Scorer]) -> DataFrame:
    """``docs`` with a struct column ``name`` computed from the whole text of each row.

    ``make`` runs once per task and returns the scorer. All other columns pass
    through unchanged.
    """
    struct = T.StructType.fromDDL(fields)
    schema = T.StructType([*docs.schema.fields, T.StructField(name, struct)])
    column = docs.columns.index(text_col)
    names = struct.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        score = make()
        types = [to_arrow_type(f.dataType) for f in struct.fields]
        for batch in batches:
            for part in slices(batch, column):
                found = score([t or "" for t in part.column(column).to_pylist()])
                arrays = [pa.array(found[n], type=t) for n, t in zip(names, types, strict=True)]
                columns = [*part.columns, pa.StructArray.from_arrays(arrays, names=names)]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, name])

    return docs.mapInArrow(run, schema)


def score_texts(
    docs: DataFrame, id_col: str, text_col: str, fields: str, make: Callable[[], Scorer]
) -> DataFrame:
    """The id and the scorer's fields for every row; other input columns are not read."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = annotate(rows, "text", "found", fields, make)
    return found.select(F.col("id").alias(id_col), "found.*")


def hashed_sample(rows: DataFrame, by: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, those with the smallest hash of column ``by``.

    Rows are first cut by their hash to little more than the limit, so that
    tasks do not each send a full sample to the driver.
    """
    total = rows.count()
    hashed = F.xxhash64(by)
    if total > limit:
        share = 1.2 * limit / total
        rows = rows.filter(F.shiftrightunsigned(hashed, 11) < int(share * (1 << 53)))
    return rows.orderBy(hashed, by).limit(limit)


def held_out(id_col: str, parts: int, part: int):
    """Whether a row belongs to the held-out part of a fixed split by its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == part, F.lit(False))
