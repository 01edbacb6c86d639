"""Concatenate part files into a single file without copying their data through the driver."""

import shutil
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa

from moodwire.sources.filesystem import HadoopPath


def can_concat_parts(parts_folder: HadoopPath, target: HadoopPath) -> bool:
    """Return whether both paths are on the same HDFS or mounted file system.

    Object stores do not support file concatenation.
    """
    return target.scheme in ("hdfs", "file") and target.shares_file_system(parts_folder)


def assemble_file(parts: Sequence[HadoopPath], target: HadoopPath) -> None:
    """Concatenate the staged `parts` in order, replacing `target` only once the file is complete.

    HDFS relinks the parts' blocks without moving data. On a mounted file system, which executors
    must share as for any Spark output, tasks write the parts at their offsets in parallel.
    """
    sizes = [part.size() for part in parts]
    if target.scheme == "hdfs":
        first_part, *remaining_parts = (
            part for part, size in zip(parts, sizes, strict=True) if size
        )
        first_part.absorb(remaining_parts)
        first_part.move_over(target)
        return
    with target.replacement() as temp_file:
        temp_file.fill_from([])
        _write_in_parallel(parts, sizes, temp_file)


def _write_in_parallel(
    parts: Sequence[HadoopPath], sizes: Sequence[int], temp_file: HadoopPath
) -> None:
    target_path = temp_file.mounted_path()

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                # Idempotent: a retried task writes the same bytes at the same offset.
                with open(row["part"], "rb") as src, open(target_path, "r+b") as dst:
                    dst.seek(row["offset"])
                    shutil.copyfileobj(src, dst)
            yield batch

    offsets = list(accumulate(sizes[:-1], initial=0))
    parts_table = pa.table(
        {"part": [part.mounted_path() for part in parts], "offset": offsets}
    )
    parts_df = temp_file.spark.createDataFrame(parts_table)
    parts_df.mapInArrow(copy_parts, parts_df.schema).write.format("noop").mode(
        "append"
    ).save()
