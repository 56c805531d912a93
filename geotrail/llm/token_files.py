"""Count tokens per document in flat files of token ids without an index.

Such a file holds nothing but ids, with a separator after each document. It is
read in blocks, each searched for separators on its own; a prefix scan over the
blocks then says where the document began that a block's first separator ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import checkpoint_dir
from .files import opened

BLOCK_TOKENS = 4 << 20


def document_lengths(files: DataFrame, separator: int, width: int = 4, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``path, start, n_tokens, ended`` for every document of the files.

    ``files`` has ``path`` and ``n_bytes``; ids are little-endian unsigned
    numbers of ``width`` bytes. ``start`` counts ids from the file's beginning,
    and ``n_tokens`` leaves the separator out. Ids behind the last separator
    are a document that has not ``ended``. Empty files and rows without a path
    or size have no documents; a repeated row counts once.
    """
    checkpoint_dir(files.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, first in zip(*(c.to_pylist() for c in batch.columns)):
                system, name = opened(path)
                with system.open_input_file(name) as source:
                    source.seek(first * width)
                    ids = np.frombuffer(source.read(min(block_tokens, size - first) * width), f"<u{width}")
                stops = first + 1 + np.flatnonzero(ids == separator)
                open_end = first + len(ids) == size and not (len(stops) and stops[-1] == size)
                if open_end:
                    stops = np.append(stops, size)
                yield pa.RecordBatch.from_pylist([{"path": path, "first": first, "stops": stops.tolist(), "open_end": open_end}], kinds)

    kinds = pa.schema([("path", pa.string()), ("first", pa.int64()), ("stops", pa.list_(pa.int64())), ("open_end", pa.bool_())])
    whole = files.select("path", F.floor(F.col("n_bytes") / width).alias("size")).filter("path is not null and size > 0").distinct()
    blocks = whole.select("path", "size", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(block_tokens).cast("bigint"))).alias("first"))
    found = blocks.repartition("path", "first").mapInArrow(search, "path string, first bigint, stops array<bigint>, open_end boolean").checkpoint()
    # One small row per block takes part in the scan, not the separators themselves.
    before = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    begun = found.select("path", "first", F.get("stops", F.size("stops") - 1).alias("last")).select("path", "first", F.coalesce(F.last("last", ignorenulls=True).over(before), F.lit(0)).alias("begun"))
    starts = F.slice(F.concat(F.array("begun"), "stops"), F.lit(1), F.size("stops"))
    documents = found.join(begun, ["path", "first"]).select("path", "open_end", F.size("stops").alias("n"), F.posexplode(F.arrays_zip(starts.alias("start"), F.col("stops").alias("stop"))).alias("i", "d"))
    ended = ~(F.col("open_end") & (F.col("i") == F.col("n") - 1))
    return documents.select("path", "d.start", (F.col("d.stop") - F.col("d.start") - ended.cast("int")).alias("n_tokens"), ended.alias("ended"))
