"""CSV exports. A new export replaces the previous one only after it is fully written."""

import csv
import io
import json
import uuid
from collections.abc import Sequence
from contextlib import ExitStack
from enum import StrEnum

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from moodwire.session import create_scratch_folder
from moodwire.sources.csv_files import get_manifest_uris
from moodwire.sources.file_assembly import assemble_file, can_concat_parts
from moodwire.sources.filesystem import HadoopPath

# By default Spark escapes quotes with a backslash and trims values, so other tools misread them.
WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "lineSep": "\n",
}

MANIFEST_SUFFIX = ".manifest.json"


class Layout(StrEnum):
    """Output layout of an export.

    `FILE` is a single file concatenated from part files on the file system. `FOLDER` is a folder of
    part files and works on any file system. `STREAMED_FILE` is a single file copied through the
    driver, for small exports to a file system that cannot concatenate parts.
    """

    FILE = "file"
    FOLDER = "folder"
    STREAMED_FILE = "streamed-file"


def export_csv(
    df: DataFrame, path: str, layout: Layout, skip_if_empty: bool = False
) -> str | None:
    """Overwrite the export at `path` and return the path of its data file or folder.

    If `skip_if_empty` is set and `df` is empty, keep the previous export and return None.
    """
    conflicting_path = path if layout == Layout.FOLDER else path + MANIFEST_SUFFIX
    if HadoopPath(df.sparkSession, conflicting_path).exists():
        raise FileExistsError(
            f"{conflicting_path} is the same export in another layout"
        )
    if layout == Layout.FOLDER:
        return export_csv_folder(df, path, skip_if_empty)
    n_rows = export_single_csv(
        df, path, skip_if_empty, streamed=layout == Layout.STREAMED_FILE
    )
    return path if n_rows or not skip_if_empty else None


def export_csv_folder(
    df: DataFrame, path: str, skip_if_empty: bool = False
) -> str | None:
    """Write a new folder of CSV files, and point the manifest `NAME.manifest.json` at it.

    The folders lie under `_parts` beside the manifest, where a scan of the tree passes them over.
    """
    spark = df.sparkSession
    manifest = HadoopPath(spark, path + MANIFEST_SUFFIX)
    folder = HadoopPath(
        spark, f"{manifest.uri().rpartition('/')[0]}/_parts/{uuid.uuid4()}"
    ).claim()
    with ExitStack() as rollback:
        rollback.callback(folder.remove)
        if write_csv(df, folder.path) == 0 and skip_if_empty:
            return None
        manifest.write_text(
            json.dumps({"fileLocations": [{"URIPrefixes": [folder.path]}]})
        )
        rollback.pop_all()
    return folder.path


def export_single_csv(
    df: DataFrame, path: str, skip_if_empty: bool = False, streamed: bool = False
) -> int:
    """Overwrite `path` with a single CSV file with one header, and return the row count.

    Executors write the part files to scratch space in parallel, and staged files are cleaned up.
    With `skip_if_empty`, an empty `df` leaves the existing file unchanged. Raises ValueError before
    writing if the file system cannot concatenate parts and `streamed` is False.
    """
    spark = df.sparkSession
    target = HadoopPath(spark, path)
    with (
        HadoopPath(spark, create_scratch_folder(spark, "export")) / "parts"
    ).staged() as staging:
        if not streamed and not can_concat_parts(staging, target):
            raise ValueError(
                f"parts cannot be joined into {path}; export a folder or stream it"
            )
        n_rows = write_csv(df, staging.path, header=False)
        if n_rows or not skip_if_empty:
            parts = [staging / "header", *staging.glob("part-*")]
            parts[0].write_text(_format_header_line(df.columns))
            if streamed:
                with target.replacement() as temp_file:
                    temp_file.fill_from(parts)
            else:
                assemble_file(parts, target)
    return n_rows


def write_csv(df: DataFrame, path: str, header: bool = True) -> int:
    """Write standard CSV to a new folder and return the row count. NULLs become empty fields."""
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("n_rows"))
    observed_df.write.options(**WRITE_OPTIONS).csv(path, header=header)
    return observation.get["n_rows"]


def resolve_export_path(spark: SparkSession, path: str) -> str:
    """Return the path of an export's data file or folder, regardless of layout."""
    manifest = HadoopPath(spark, path + MANIFEST_SUFFIX)
    return (
        get_manifest_uris(json.loads(manifest.read_text()))[0]
        if manifest.exists()
        else path
    )


def expand_export_paths(spark: SparkSession, folder: str) -> list[str]:
    """Return `folder` and the current data folder of each export manifest directly inside it."""
    manifests = HadoopPath(spark, folder).glob(f"*{MANIFEST_SUFFIX}")
    return [
        folder,
        *(
            resolve_export_path(spark, m.path.removesuffix(MANIFEST_SUFFIX))
            for m in manifests
        ),
    ]


def _format_header_line(columns: Sequence[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(columns)
    return buffer.getvalue()
