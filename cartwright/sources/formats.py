"""Write and read export formats with options that round-trip any string losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FILE_FORMATS = ("csv", "json", "orc")

# Multiline CSV files are not splittable across tasks, so files are kept small.
MAX_RECORDS_PER_FILE = 1_000_000

# Quotes are doubled as in RFC 4180. Null is an empty field; an empty string is a pair of quotes.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    # This defaults to the NUL character, which would then be dropped next to quotes.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_OPTIONS = {
    "csv": {**_CSV_DIALECT, **_TIMESTAMP_OPTIONS},
    "json": _TIMESTAMP_OPTIONS,
    "orc": {},
}


def write_export(df: DataFrame, path: str, file_format: str, partition_by: str) -> None:
    """Overwrite the export at ``path``."""
    df.write.options(
        maxRecordsPerFile=MAX_RECORDS_PER_FILE,
        partitionOverwriteMode="static",
        **_OPTIONS[file_format],
    ).save(path, file_format, mode="overwrite", partitionBy=partition_by)


def read_export(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read an export with its declared schema, failing on any malformed record."""
    options = {**_OPTIONS[file_format], "mode": "FAILFAST"}
    if file_format == "csv":
        # Spark parses both empty fields and strings equal to `nullValue` (by default, the empty
        # string) as null. A unique sentinel keeps empty strings distinct from nulls.
        options |= {"multiLine": True, "nullValue": uuid.uuid4().hex}
    return spark.read.load(path, file_format, schema, **options).select(*schema.names)
