"""CSV file readers. All of them detect record boundaries the same way, regardless of file size."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, ltrim, when

from moodwire.functions.csv_text import parse_csv_header, swap_dialect
from moodwire.operators.columns import FieldMapping, apply_mapping, quoted
from moodwire.operators.documents import explode_csv_by_position, explode_csv_payload
from moodwire.operators.profiling import MISSING_TOKENS, infer_types
from moodwire.sources.csv_splitting import split_into_documents
from moodwire.sources.filesystem import HadoopPath

log = logging.getLogger(__name__)

# Files up to this size are read by a single task; larger files are split across tasks.
WHOLE_FILE_BYTES = 16 << 20

_DOCUMENT_COLUMN = "_document"


def read_csv_tree(
    spark: SparkSession,
    path: str | list[str],
    columns: Sequence[str],
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read `columns` as strings from CSV files, scanning folders recursively.

    Each file is parsed using its own header, so columns may be reordered, added or missing. Empty
    fields become NULL, and records whose field count differs from the header's are skipped.
    """
    documents = _read_csv_documents(
        spark, [path] if isinstance(path, str) else path, whole_file_bytes
    )
    return explode_csv_payload(documents, _DOCUMENT_COLUMN, columns).select(
        *map(quoted, columns)
    )


def read_csv_file(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read a CSV file, or the part files of one export, with all header columns as strings.

    Blank column names become `Unnamed: POSITION`, and duplicates get a suffix (`.1`, `.2`, ...).
    """
    documents = _read_csv_documents(spark, [path], whole_file_bytes)
    non_empty_df = documents.filter(col(_DOCUMENT_COLUMN).rlike(r"[^\r\n]"))
    (header,) = non_empty_df.select(
        parse_csv_header(col(_DOCUMENT_COLUMN))
    ).first() or [[]]
    return explode_csv_by_position(
        documents, _DOCUMENT_COLUMN, _deduplicate_column_names(header)
    )


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    na_values: Sequence[str] = MISSING_TOKENS,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read a CSV file with `na_values` as NULL, inferring column types from all other values."""
    raw_df = read_csv_file(spark, path, whole_file_bytes)
    columns = {name: col(quoted(name)) for name in raw_df.columns}
    cleaned_df = raw_df.select(
        *(when(~c.isin(*na_values), c).alias(n) for n, c in columns.items())
    )
    types = infer_types(cleaned_df) if columns else {}
    return apply_mapping(
        cleaned_df, [FieldMapping(name, name, types[name]) for name in types]
    )


def read_manifest(
    spark: SparkSession,
    manifest_path: str,
    columns: Sequence[str],
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read a manifest's files and folders using its CSV dialect, mapping `columns` by position.

    Missing URIs are logged and skipped. Records with the wrong field count are also skipped.
    """
    manifest = json.loads(HadoopPath(spark, manifest_path).read_text())
    existing_uris = []
    for uri in get_manifest_uris(manifest):
        if uri and HadoopPath(spark, uri).exists():
            existing_uris.append(uri)
        else:
            log.warning("%s lists %r, which does not exist", manifest_path, uri)

    settings = manifest.get("globalUploadSettings") or {}
    dialect = settings.get("delimiter") or ",", settings.get("textqualifier") or '"'
    has_header = str(settings.get("containsHeader")).lower() != "false"
    documents = _read_csv_documents(
        spark, existing_uris, whole_file_bytes, dialect, has_header
    )
    return explode_csv_by_position(
        documents, _DOCUMENT_COLUMN, columns, has_header, *dialect
    )


def get_manifest_uris(manifest: dict) -> list[str]:
    """Return the sorted, distinct file and folder URIs in a parsed manifest."""
    locations = manifest["fileLocations"]
    uri_lists = (
        location.get(key, [])
        for location in locations
        for key in ("URIs", "URIPrefixes")
    )
    return sorted({uri.strip() for uris in uri_lists for uri in uris})


def _read_csv_documents(
    spark: SparkSession,
    paths: list[str],
    whole_file_bytes: int,
    dialect: tuple[str, str] = (",", '"'),
    has_header: bool = True,
) -> DataFrame:
    """Read files as standard CSV documents: one per small file, several per large file."""
    is_small = col("_metadata.file_size") <= whole_file_bytes
    normalized_text = swap_dialect(col("value"), *map(lit, dialect))
    small_files = spark.read.text(
        paths, wholetext=True, recursiveFileLookup=True
    ).filter(is_small)
    documents = small_files.select(
        ltrim(normalized_text, lit("\N{BYTE ORDER MARK}")).alias(_DOCUMENT_COLUMN)
    )
    if any(HadoopPath(spark, path).size() > whole_file_bytes for path in paths):
        lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).filter(
            ~is_small
        )
        if not lines.isEmpty():
            documents = documents.union(
                split_into_documents(lines, normalized_text, has_header)
            )
    return documents


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    names: dict[str, str] = {}
    for position, raw_name in enumerate(header):
        name = base_name = raw_name or f"Unnamed: {position}"
        suffix = 0
        while name.lower() in names:
            suffix += 1
            name = f"{base_name}.{suffix}"
        names[name.lower()] = name
    return list(names.values())
