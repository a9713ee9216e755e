"""Convert small results, such as metrics and reports, between JSON files, Python values and DataFrames."""

from __future__ import annotations

import json
import logging
import traceback
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from helpsift.errors import InputError
from helpsift.session import map_concurrently
from helpsift.sources import files

log = logging.getLogger("helpsift")

Record = dict[str, Any]

MAX_REPORT_ROWS = 100_000


def write_record(
    spark: SparkSession, path: str | None, record: Mapping[str, Any]
) -> None:
    """Log a record and, if a path is given, write it as single-line JSON readable by ``spark.read.json``."""
    text = json.dumps(record, ensure_ascii=False, default=str)
    log.info("%s: %s", path or "report", text)
    if path:
        files.write_text(spark, path, text + "\n")


def read_record(spark: SparkSession, path: str) -> Record | None:
    """Read a JSON record, or return None if the path does not exist."""
    return (
        json.loads(files.read_text(spark, path)) if files.exists(spark, path) else None
    )


@contextmanager
def recording_failure(
    spark: SparkSession, folder: str, **context: Any
) -> Iterator[None]:
    """Write ``error.json`` to ``folder`` if the block raises. On success, mark any previous error as resolved."""
    path = files.join_path(folder, "error.json")
    try:
        yield
    except Exception as error:
        record = {
            "failed_at": datetime.now(UTC).isoformat(),
            "error": type(error).__name__,
            "message": str(error),
            "traceback": traceback.format_exc(),
            **context,
        }
        try:
            write_record(spark, path, record)
        except Exception:
            log.exception("could not leave an error record in %s", folder)
        raise
    previous_error = read_record(spark, path)
    if previous_error and "resolved_at" not in previous_error:
        write_record(
            spark,
            path,
            {"resolved_at": datetime.now(UTC).isoformat(), **previous_error},
        )


def as_records(summary: DataFrame) -> list[Record]:
    """Collect a summary as dicts. Raise ``InputError`` rather than truncate if it exceeds ``MAX_REPORT_ROWS``."""
    rows = summary.take(MAX_REPORT_ROWS + 1)
    if len(rows) > MAX_REPORT_ROWS:
        raise InputError(
            f"a summary of {summary.columns} has over {MAX_REPORT_ROWS} rows; store it as a table"
        )
    return [row.asDict(recursive=True) for row in rows]


def collect_record(aggregate_df: DataFrame) -> Record:
    """Collect the single row of a global aggregate as a dict."""
    return aggregate_df.first().asDict(recursive=True)


def collect_report(**sections: DataFrame) -> dict[str, list[Record]]:
    """Collect several summaries concurrently and return their rows keyed by section name."""
    spark = next(iter(sections.values())).sparkSession
    return dict(
        zip(
            sections,
            map_concurrently(spark, as_records, sections.values()),
            strict=True,
        )
    )


def records_to_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few records, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )
