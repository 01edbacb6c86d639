"""Operators for dashboard manifests, which list data files and their CSV dialect."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, octet_length, posexplode

from moodwire.functions.csv_text import swap_dialect
from moodwire.functions.json_text import json_string, read_json
from moodwire.functions.objects import split_object_uri
from moodwire.functions.text import null_if_empty
from moodwire.operators.columns import with_column_no_pushdown
from moodwire.operators.documents import explode_csv_by_position
from moodwire.operators.grouping import salted_join
from moodwire.schemas import ENRICHED_COLUMNS, MANIFEST_SCHEMA, OBJECT_KEY

_DIALECT = ("delimiter", "quote", "has_header")


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """Parse each manifest's `locations` (NULL if malformed) and CSV dialect, applying defaults."""
    parsed = with_column_no_pushdown(
        manifests, "manifest", read_json(col("body"), MANIFEST_SCHEMA)
    )
    settings = col("manifest.globalUploadSettings")
    return parsed.select(
        "manifest_id",
        col("manifest.fileLocations").alias("locations"),
        coalesce(null_if_empty(settings["delimiter"]), lit(",")).alias("delimiter"),
        coalesce(null_if_empty(settings["textqualifier"]), lit('"')).alias("quote"),
        (~lower(settings["containsHeader"]).eqNullSafe("false")).alias("has_header"),
    )


def explode_manifest_uris(parsed_manifests: DataFrame) -> DataFrame:
    """Return one row per manifest URI, with its location and URI indexes, bucket, key and dialect."""
    locations = parsed_manifests.select(
        "*", posexplode("locations").alias("location_no", "place")
    )
    entries = locations.select("*", posexplode("place.URIs").alias("uri_no", "entry"))
    uris = entries.withColumn("uri", json_string(col("entry"))).dropna(subset="uri")
    return uris.select(
        "manifest_id", "location_no", "uri_no", *split_object_uri(col("uri")), *_DIALECT
    )


def resolve_files(manifest_uris: DataFrame, files: DataFrame) -> DataFrame:
    """Look up each manifest URI in `files`, adding `found` and `size_bytes`."""
    file_sizes = files.select(
        *OBJECT_KEY,
        lit(True).alias("found"),
        octet_length("body").cast("bigint").alias("size_bytes"),
    )
    return salted_join(
        manifest_uris, file_sizes, OBJECT_KEY, "manifest_id", "left"
    ).fillna({"found": False})


def manifest_problems(parsed_manifests: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per malformed manifest and per reference to a missing file."""
    malformed = parsed_manifests.filter(col("locations").isNull()).select(
        "manifest_id", lit("malformed_manifest").alias("problem")
    )
    missing = resolve_files(explode_manifest_uris(parsed_manifests), files).filter(
        ~col("found")
    )
    return missing.select(
        "manifest_id", lit("missing_file").alias("problem"), *OBJECT_KEY
    ).unionByName(malformed, allowMissingColumns=True)


def load_manifest_records(parsed_manifests: DataFrame, files: DataFrame) -> DataFrame:
    """Load each manifest's records, mapping fields to the four enriched columns by position.

    Files are deduplicated within each manifest. Records with the wrong field count are dropped.
    """
    manifest_uris = (
        explode_manifest_uris(parsed_manifests)
        .select("manifest_id", *OBJECT_KEY, *_DIALECT)
        .distinct()
    )
    dialect = col("delimiter"), col("quote")
    documents = salted_join(manifest_uris, files, OBJECT_KEY, "manifest_id")
    normalized = documents.withColumn("body", swap_dialect(col("body"), *dialect))
    return explode_csv_by_position(
        normalized,
        "body",
        ENRICHED_COLUMNS,
        col("has_header"),
        *dialect,
        keep=["manifest_id"],
    )
