"""Read a flat order-line export and type its cells.

Every cell arrives as text. Typing never fails the job: null tokens and cells
that do not parse become nulls, and ``type_problems`` reports them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadstar.functions.text import null_tokens_to_null, strip
from loadstar.operators.cleaning import conform

POSITION = "source_row"

# The 29 export columns in file order, with the declared type of each.
# "text" stays a string; "id" is a bigint key.
EXPORT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("order_item_id", "id"),
    ("order_id", "id"),
    ("order_date", "date"),
    ("order_status", "text"),
    ("customer_id", "id"),
    ("customer_name", "text"),
    ("email", "text"),
    ("customer_city", "text"),
    ("customer_region", "text"),
    ("customer_country", "text"),
    ("warehouse_id", "id"),
    ("warehouse_name", "text"),
    ("warehouse_city", "text"),
    ("warehouse_region", "text"),
    ("product_id", "id"),
    ("product_name", "text"),
    ("category", "text"),
    ("unit_price", "decimal(10,2)"),
    ("quantity", "int"),
    ("line_total", "decimal(12,2)"),
    ("shipment_id", "id"),
    ("carrier_id", "id"),
    ("carrier_name", "text"),
    ("service_level", "text"),
    ("ship_date", "date"),
    ("expected_delivery_date", "date"),
    ("actual_delivery_date", "date"),
    ("delivery_status", "text"),
    ("shipping_cost", "decimal(10,2)"),
)
EXPORT_NAMES = tuple(name for name, _ in EXPORT_COLUMNS)
TEXT_COLUMNS = tuple(name for name, kind in EXPORT_COLUMNS if kind == "text")
DATE_COLUMNS = tuple(name for name, kind in EXPORT_COLUMNS if kind == "date")

# Longest text (in code points) each text column may hold once stripped.
MAX_LENGTHS = {
    "warehouse_name": 150, "warehouse_city": 150, "warehouse_region": 150,
    "carrier_name": 150, "customer_name": 150,
    "product_name": 255, "email": 255,
    "category": 100, "customer_city": 100,
    "customer_region": 50, "customer_country": 50,
    "order_status": 20, "service_level": 20, "delivery_status": 20,
}

# Values of columns that an export may leave out.
COLUMN_DEFAULTS = {"customer_country": "Ghana"}

MOST_CSV_COLUMNS = 60

ID_PATTERN = r"^-?[0-9]+\z"
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

RAW_SCHEMA = T.StructType(
    [T.StructField(POSITION, T.LongType(), False)]
    + [T.StructField(name, T.StringType(), True) for name in EXPORT_NAMES])


def _spark_type(kind: str) -> str:
    return {"id": "bigint", "text": "string", "date": "date", "int": "int"}.get(kind, kind)


def _data_type(kind: str) -> T.DataType:
    if kind.startswith("decimal("):
        precision, scale = kind[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return {"id": T.LongType(), "text": T.StringType(), "date": T.DateType(),
            "int": T.IntegerType()}[kind]


TYPED_SCHEMA = T.StructType(
    [T.StructField(POSITION, T.LongType(), False)]
    + [T.StructField(name, _data_type(kind), True) for name, kind in EXPORT_COLUMNS])


def _pattern(kind: str) -> str | None:
    if kind == "id":
        return ID_PATTERN
    if kind == "date":
        return DATE_PATTERN
    if kind == "text":
        return None
    return NUMBER_PATTERN


def parse_cell(raw: Column, kind: str) -> Column:
    """Typed value of one raw cell, or null if it is a null token or does not parse.

    No pattern matches a null token, so only text is compared with the tokens. All columns are typed
    in one compiled method, which the JVM optimises only while it is short.
    """
    pattern = _pattern(kind)
    if pattern is None:
        return null_tokens_to_null(raw)
    if kind == "int":
        typed = raw.try_cast("decimal(38,0)").try_cast("int")
    else:
        typed = raw.try_cast(_spark_type(kind))
    return F.when(raw.rlike(pattern), typed)


def _all_columns(frame: DataFrame) -> DataFrame:
    """The position and every export column as text, in order."""
    return conform(frame, T.StructType([frame.schema[POSITION], *RAW_SCHEMA.fields[1:]]), COLUMN_DEFAULTS)


def read_export_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read an export with every column as text, bound by column name. A column
    that the export lacks takes its default, or null; a null cell stays null.

    Parquet exports carry their own ``source_row``. For CSV see ``read_csv_raw``.
    """
    if fmt == "parquet":
        return _all_columns(spark.read.parquet(path))
    if fmt != "csv":
        raise ValueError(f"unsupported export format: {fmt}")
    return read_csv_raw(spark, path)


class HeaderError(ValueError):
    """A CSV file whose first record does not name its columns."""


def _bound_columns(header: pa.RecordBatch, file: str) -> dict[str, int]:
    """Where each known column stands in a file, by the cells of its first record."""
    names = [(header.column(k)[0].as_py() or "").strip("\ufeff \t") for k in range(MOST_CSV_COLUMNS + 1)]
    known = [name for name in names if name in RAW_SCHEMA.names]
    if names[-1] or not known or len(known) > len(set(known)):
        raise HeaderError(f"{file}: the header must name columns of the export, each once, "
                          f"and at most {MOST_CSV_COLUMNS} in all")
    return {name: names.index(name) for name in known}


def read_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or all files below a folder, with every column as text.

    Each file is bound by its own header, so files may order their columns
    differently, leave some out (the default is taken, or null) and have others,
    which are not read. Quoted cells may hold commas, doubled quotes, backslashes
    and line breaks; in files whose records end with CR and LF, such a pair within a
    cell becomes LF. As a record may span lines, one task reads a whole file, so large
    exports should come in several files.

    ``source_row`` is a struct of the file and the row: the number in the
    file's own ``source_row`` column, or else the row's place in the file.
    """
    cells = ", ".join(f"_c{k} string" for k in range(MOST_CSV_COLUMNS + 1))
    found = (spark.read.schema(cells).option("multiLine", True).option("escape", '"')
             .option("recursiveFileLookup", True).csv(path).select("*", F.col("_metadata.file_path").alias("file")))
    names = list(EXPORT_NAMES)

    def bind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, place, row = None, {}, 0
        for batch in batches:
            start = 0
            runs = pc.run_end_encode(batch["file"])
            for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
                part = batch.slice(start, end - start)
                start = end
                if name != file:  # a task reads its files one after the other, from their headers on
                    file, place, row = name, _bound_columns(part, name), 0
                    part = part.slice(1)
                size = part.num_rows
                numbers = part.column(place[POSITION]).cast(pa.int64()) if POSITION in place else \
                    pa.array(range(row, row + size), pa.int64())
                row += size
                position = pa.StructArray.from_arrays([pa.array([file] * size, pa.string()), numbers], ["file", "row"])
                yield pa.RecordBatch.from_arrays([position, *(
                    part.column(place[c]) if c in place else pa.array([COLUMN_DEFAULTS.get(c)] * size, pa.string())
                    for c in names)], [POSITION, *names])

    return found.mapInArrow(bind, f"{POSITION} struct<file:string,row:long>, " + ", ".join(f"{c} string" for c in names))


def type_export(raw: DataFrame) -> DataFrame:
    """Cast every raw export column to its declared type, keeping each row and its position."""
    return raw.select(POSITION, *[parse_cell(F.col(name), kind).alias(name)
                                  for name, kind in EXPORT_COLUMNS])


def read_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The typed export: one row per export row with the 29 declared types."""
    return type_export(read_export_raw(spark, path, fmt))


def type_problems(raw: DataFrame) -> DataFrame:
    """One row per raw cell that does not fit its declared type.

    ``unparsable``: present, not a null token, but does not parse.
    ``out_of_range``: a number that parses but exceeds its precision.
    ``too_long``: stripped text longer than the column allows.
    Columns: source_row, column_name, problem, raw_value. A short test passes over
    rows without a suspicious cell; only the others are examined cell by cell.
    """
    problems, suspect = [], F.lit(False)
    for name, kind in EXPORT_COLUMNS:
        raw_col = F.col(name)
        pattern = _pattern(kind)
        if pattern is None:
            limit = MAX_LENGTHS.get(name)
            if limit is None:
                continue
            # Text has at least as many bytes as characters, so only long cells are stripped.
            suspicious = F.octet_length(raw_col) > limit
            wrong = suspicious & (F.char_length(strip(null_tokens_to_null(raw_col))) > limit)
            problem = F.lit("too_long")
        else:
            suspicious = raw_col.isNotNull() & parse_cell(raw_col, kind).isNull()
            wrong = suspicious & null_tokens_to_null(raw_col).isNotNull()
            problem = F.when(raw_col.rlike(pattern), "unparsable" if kind == "date" else "out_of_range") \
                .otherwise("unparsable")
        suspect = suspect | suspicious
        problems.append(F.when(wrong, F.struct(F.lit(name).alias("column_name"), problem.alias("problem"),
                                               raw_col.alias("raw_value"))))
    found = F.array_compact(F.array(*problems))
    return (raw.where(suspect).select(POSITION, F.explode(found).alias("p"))
            .select(POSITION, "p.column_name", "p.problem", "p.raw_value"))
