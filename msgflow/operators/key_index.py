"""Look keys up in a store table without reading the whole table.

The index of a table lies beside it and consists of *parts*.  A part holds the
keys of some of the table's data files, in folders by hash, so a lookup reads
only the folders that can hold its keys.  Data files that no part covers yet are
read directly.  The answer is therefore always that of the whole table, whether
the index is old, missing or half written.

A part counts once its row in the ``parts`` table is written, after its keys.  If
a data file leaves the table (a rewrite, a retention run), the parts that cover it
no longer count, and their other files are read directly until the next
:func:`refresh`.  Parts are never deleted here: other jobs may be reading them.
"""

from __future__ import annotations

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow import tables

#: The columns that identify a row of each table that can have an index.
KEYS = {"messages": ["messageId"], "acks": ["queue", "subscriber", "messageId"]}
#: Keys that a folder holds on average, and the most folders of a part.
FOLDER_KEYS, MOST_FOLDERS = 1_000_000, 4096
#: Keys of one lookup that are sent to every task; more are shuffled instead.
BROADCAST_KEYS = 1_000_000

PARTS_SCHEMA = "part string, folders int, files array<string>, replaces array<string>"


class Part(NamedTuple):
    part: str
    folders: int
    files: list[str]
    replaces: list[str]


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}_keys"


def _folder(keys: list[str], folders: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(folders)).cast("int")


def _coverage(spark: SparkSession, root: str, name: str) -> tuple[list[Part], list[str]]:
    """The parts that count, and the data files that none of them covers."""
    files = set(tables.data_files(spark, root, name))
    record = f"{_path(root, name)}/parts"
    rows = spark.read.schema(PARTS_SCHEMA).parquet(record).collect() if tables.exists(spark, record) else []
    parts = [Part(*row) for row in rows]
    replaced = {old for part in parts for old in part.replaces}
    parts = [part for part in parts if part.part not in replaced and files.issuperset(part.files)]
    return parts, sorted(files.difference(*(part.files for part in parts)))


def _keys_of(spark: SparkSession, root: str, name: str, parts: list[Part], loose: list[str],
             touched: list[int] | None = None) -> DataFrame:
    """The keys in some parts and data files; of the parts, only the folders ``touched`` if given."""
    keys = KEYS[name]
    found = [tables.read_files(spark, root, name, loose).select(*keys)] if loose else []
    for part in parts:
        rows = spark.read.schema(", ".join(f"{key} string" for key in keys) + ", folder int").parquet(
            f"{_path(root, name)}/{part.part}")
        if touched is not None:
            rows = rows.where(F.col("folder").isin(sorted({folder % part.folders for folder in touched})))
        found.append(rows.select(*keys))
    return reduce(DataFrame.unionAll, found, tables.empty(spark, name).select(*keys))


def known_keys(wanted: DataFrame, root: str, name: str) -> DataFrame:
    """Those keys in ``wanted`` that occur in the table, once each; null keys never do.

    ``wanted`` needs the table's key columns and is read twice.
    """
    spark, keys = wanted.sparkSession, KEYS[name]
    parts, loose = _coverage(spark, root, name)
    # Folder counts are powers of two, so a key's place among the most folders gives its place in every part.
    places = wanted.groupBy(_folder(keys, MOST_FOLDERS).alias("folder")).count().collect()
    rows = _keys_of(spark, root, name, parts, loose, [place["folder"] for place in places])
    wanted = wanted.select(*keys)
    if sum(place["count"] for place in places) <= BROADCAST_KEYS:
        wanted = F.broadcast(wanted)
    return rows.join(wanted, keys, "left_semi").distinct()


def refresh(spark: SparkSession, root: str, name: str, most_loose: int = 64) -> bool:
    """Take new data files into the index once there are ``most_loose`` or more; return whether it did.

    The new part takes in the parts that cover no more files than it does, so the
    number of parts grows with the logarithm of the number of files.
    """
    parts, files = _coverage(spark, root, name)
    if len(files) < max(1, most_loose):
        return False
    loose, merged = list(files), []
    for part in sorted(parts, key=lambda part: len(part.files)):
        if len(part.files) > len(files):
            break
        merged.append(part)
        files = files + part.files
    rows = _keys_of(spark, root, name, merged, loose)
    folders = min(MOST_FOLDERS, 1 << (rows.count() // FOLDER_KEYS).bit_length())
    part = f"part-{uuid.uuid4().hex}"
    (rows.distinct().withColumn("folder", _folder(KEYS[name], folders)).hint("rebalance", "folder")
     .sortWithinPartitions("folder", *KEYS[name]).write.partitionBy("folder").parquet(f"{_path(root, name)}/{part}"))
    record = spark.createDataFrame([(part, folders, files, [old.part for old in merged])], PARTS_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{_path(root, name)}/parts")
    return True
