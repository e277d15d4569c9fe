"""Read large CSV files in parallel although quoted values may hold line breaks.

Where a task starts reading in the middle of a file, a line break ends a record only if the number of
quotes before it is even. The quotes of each block are counted first; sums over the blocks before it tell
whether a block starts inside a quoted value. Records are then cut from each block on its own, and the
few that cross from one block to another are put together from their parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class UnbalancedQuotesError(ValueError):
    """Raised for a file with an odd number of quotes, in which records can't be told apart."""


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))


def _blocks_inside_values(lines: DataFrame) -> dict[tuple[str, int], bool]:
    """For each block of each file, whether it starts inside a quoted value.

    The driver holds a flag for each block. It holds the list of blocks already, to hand them out to tasks.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    counts = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
    until = F.sum("quotes").over(Window.partitionBy("file").orderBy("block"))
    last = F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull()
    inside = {}
    for row in counts.select("file", "block", (until % 2).alias("after"), ((until - F.col("quotes")) % 2).alias("before"),
                             last.alias("last")).toLocalIterator():
        if row.last and row.after:
            raise UnbalancedQuotesError(f"{row.file} has an odd number of quotes")
        inside[row.file, row.block] = bool(row.before)
    return inside


def _record_cutter(inside: dict[tuple[str, int], bool]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns the lines of blocks into records without their headers: ``record``, ``file``, ``block``, ``part``.

    ``part`` is null for whole records, 0 for the rest of a record begun in an earlier block, and 1 for the
    beginning of one that ends in a later block.
    """
    def batch_of(records, file, block, part):
        n = len(records)
        return pa.RecordBatch.from_arrays(
            [pa.array(records, pa.string()), pa.array([file] * n, pa.string()), pa.array([block] * n, pa.int64()),
             pa.array([part] * n, pa.int32())], ["record", "file", "block", "part"])

    def runs_of_blocks(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            lines, *keys = batch.columns
            changed = pc.or_(*(pc.not_equal(k.slice(1), k.slice(0, len(k) - 1)) for k in keys))
            cuts = [0, *(np.flatnonzero(changed.to_numpy(zero_copy_only=False)) + 1).tolist(), len(lines)]
            for start, stop in zip(cuts, cuts[1:]):
                yield tuple(k[start].as_py() for k in keys), lines.slice(start, stop - start)

    def run(batches):
        here, quoted, continues, header, held = None, 0, False, False, []
        for key, lines in runs_of_blocks(batches):
            if key != here:
                if held:
                    yield batch_of(["\n".join(held)], *here, 0 if continues else 1)
                if key not in inside:
                    raise RuntimeError(f"{key[0]} was split in another way when its quotes were counted; read it again")
                here, held = key, []
                quoted = int(inside[key])
                continues, header = bool(quoted), key[1] == 0
            odd = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False) % 2
            after = (quoted + np.cumsum(odd)) % 2
            whole = (after == 0) & (odd == 0)
            spread = np.flatnonzero(~whole)
            if header and whole[0]:
                header = whole[0] = False
            for i in spread.tolist():
                held.append(lines[i].as_py())
                if not after[i]:
                    if not header:
                        yield batch_of(["\n".join(held)], *here, 0 if continues else None)
                    header, continues, held = False, False, []
            quoted = int(after[-1])
            yield batch_of(lines.filter(pa.array(whole)), *here, None)
        if held:
            yield batch_of(["\n".join(held)], *here, 0 if continues else 1)

    return run


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record``: the text of each record of the CSV files under ``path``, without headers and empty lines.

    Quotes must enclose values and be doubled inside them. Line breaks inside values stay as they are.
    """
    lines = _lines(spark, path)
    inside = _blocks_inside_values(lines)
    cut = lines.mapInArrow(_record_cutter(inside), "record string, file string, block long, part int")
    records = cut.where("part IS NULL").select("record")
    if any(inside.values()):
        parts = cut.where("part IS NOT NULL")
        begun = F.sum("part").over(Window.partitionBy("file").orderBy("block", "part"))  # two parts a block at most
        texts = F.transform(F.array_sort(F.collect_list(F.struct("block", "part", "record"))), lambda p: p["record"])
        joined = parts.withColumn("number", begun).groupBy("file", "number").agg(F.concat_ws("\n", texts).alias("record"))
        records = records.unionByName(joined.select("record"))
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record != ''")
