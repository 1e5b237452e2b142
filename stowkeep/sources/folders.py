"""Parallel recursive directory listing.

Spark's file sources hold the entire listing on the driver and skip empty files and names that
start with a dot or an underscore, which makes them unsuitable for an inventory.
"""

import os
from collections import deque
from collections.abc import Iterator
from contextlib import suppress
from functools import reduce

from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stowkeep.operators.partitions import repartition_across_cores
from stowkeep.sinks.scratch import materialize
from stowkeep.sources.storage import Storage
from stowkeep.workers import Rows, map_partitions, register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum directories a task lists per starting path. The rest are redistributed to other tasks.
MAX_FOLDERS_PER_WALK = 64

_ENTRY_SCHEMA = "root string, relative_path string, size_bytes bigint, updated_at timestamp, is_folder boolean"


def list_files(roots_df: DataFrame) -> DataFrame:
    """Recursively list files under each `root` with `relative_path`, `size_bytes`, `updated_at`.

    A root that doesn't exist produces no rows.
    """
    pending_df = roots_df.select("root", lit("").alias("relative_path")).distinct()
    file_dfs = []
    while not file_dfs or not pending_df.isEmpty():
        partitioned_df = repartition_across_cores(pending_df, "root", "relative_path")
        entries_df = materialize(
            map_partitions(partitioned_df, _walk_folders, _ENTRY_SCHEMA)
        )
        file_dfs.append(entries_df.where(~col("is_folder")).drop("is_folder"))
        pending_df = entries_df.where("is_folder").select("root", "relative_path")
    return reduce(DataFrame.unionByName, file_dfs)


def _walk_folders(starts: Rows) -> Rows:
    storage = Storage()
    for start in starts:
        yield from _walk(storage, **start)


def _walk(storage: Storage, root: str, relative_path: str) -> Rows:
    """Traverse breadth-first up to the limit, yielding files and any unvisited directories."""
    queue = deque([relative_path])
    for _ in range(MAX_FOLDERS_PER_WALK):
        if not queue:
            break
        folder = queue.popleft()
        for info in _list_folder_entries(*storage.resolve(f"{root}/{folder}")):
            if info.type == FileType.Directory:
                queue.append(f"{folder}{info.base_name}/")
                if len(queue) > MAX_FOLDERS_PER_WALK:
                    yield {
                        "root": root,
                        "relative_path": queue.pop(),
                        "is_folder": True,
                    }
            elif info.type == FileType.File:
                yield {
                    "root": root,
                    "relative_path": folder + info.base_name,
                    "size_bytes": info.size,
                    "updated_at": info.mtime,
                    "is_folder": False,
                }
    for folder in queue:
        yield {"root": root, "relative_path": folder, "is_folder": True}


def _list_folder_entries(fs: FileSystem, folder: str) -> Iterator[FileInfo]:
    """Yield direct children. Arrow lists eagerly, so local paths are streamed with `scandir`."""
    if fs.type_name != "local":
        yield from fs.get_file_info(FileSelector(folder, allow_not_found=True))
        return
    with suppress(FileNotFoundError), os.scandir(folder) as entries:
        yield from (fs.get_file_info(entry.path) for entry in entries)
