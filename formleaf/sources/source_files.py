"""Read a source table incrementally, skipping files that earlier runs have processed.

A file is identified by its path, size and modification time from Spark's ``_metadata`` column.
These values come from the file listing, and filters on them are pushed down to the listing, so
processed files are never opened.
"""

import logging
import re
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formleaf.schemas import FILE_METADATA_SCHEMA

_log = logging.getLogger(__name__)

# New files are inlined in the query plan. Above this limit, fall back to a full table scan.
MAX_LISTED_FILES = 100_000


def _file_stamp_column(df: DataFrame) -> Column:
    metadata = df.metadataColumn("_metadata")
    return F.struct(
        *(metadata[name].alias(name) for name in FILE_METADATA_SCHEMA.names)
    )


def _list_files(source_df: DataFrame, paths: list[str]) -> DataFrame:
    """Return the ``source_file`` metadata of every file under the parent folders of ``paths``."""
    folders = {unquote(path.rpartition("/")[0]) for path in paths}
    patterns = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder) for folder in sorted(folders)
    ]
    files_df = source_df.sparkSession.read.load(
        patterns, "binaryFile", recursiveFileLookup=True
    )
    return files_df.select(_file_stamp_column(files_df).alias("source_file"))


def filter_unread_files(
    source_df: DataFrame,
    processed_files_df: DataFrame,
    max_listed_files: int = MAX_LISTED_FILES,
) -> DataFrame:
    """Add a ``source_file`` column and skip files already listed in ``processed_files_df``.

    Rewritten files and late-arriving files with old timestamps both count as new. A source that is
    not file-based, such as a view, is returned in full with a null ``source_file``.
    """
    try:
        annotated_df = source_df.withColumn(
            "source_file", _file_stamp_column(source_df)
        )
        paths = source_df.inputFiles()
    except AnalysisException:
        return source_df.withColumn(
            "source_file", F.lit(None).cast(FILE_METADATA_SCHEMA)
        )
    if not paths or processed_files_df.isEmpty():
        return annotated_df
    new_files_df = _list_files(source_df, paths).join(
        processed_files_df, "source_file", "left_anti"
    )
    # A hash collision with a new file only causes a processed file to be read again.
    hashes = (
        new_files_df.select(F.xxhash64("source_file.file_path"))
        .limit(max_listed_files + 1)
        .collect()
    )
    if len(hashes) > max_listed_files:
        _log.warning("Over %d files are new, so all files are read.", max_listed_files)
        return annotated_df
    hash_literals = ", ".join(f"{path_hash}L" for (path_hash,) in hashes) or "NULL"
    return annotated_df.where(f"xxhash64(source_file.file_path) IN ({hash_literals})")
