"""Reading and writing binary files in the shared folder, wherever it is stored."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """Deal out rows that stand for much work each; without a number of partitions, Spark would merge so few bytes."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def read_file(uri: str) -> bytes:
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_input_file(path) as file:
        return file.read()


def write_file(uri: str, parts) -> int:
    """Write the byte strings under a name of their own, then give the file its final name.

    A task that is run again replaces the file by an equal one, and no reader sees half a file.
    """
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    draft, size = f"{path}.{uuid.uuid4().hex}", 0
    with store.open_output_stream(draft) as file:
        for part in parts:
            file.write(part)
            size += len(part)
    store.move(draft, path)
    return size
