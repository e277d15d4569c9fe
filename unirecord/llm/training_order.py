"""Write token sequences to binary shards in the random order in which training reads them.

Documents are laid end to end and cut into sequences of equal length. A keyed Feistel permutation
gives each sequence its slot in the training order, so the order needs no sort keys, no table and no
global shuffle list, and any task can compute it alone. Each shard holds a range of slots, each slot
the same number of bytes: training reads shards from front to back and resumes at any slot by a seek.
"""

from __future__ import annotations

import hashlib
import itertools
import os
from collections.abc import Iterator

import numpy as np
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unirecord.llm.batches import map_rows
from unirecord.llm.byte_bpe import RANKS_FILE, read_ranks, token_ids
from unirecord.llm.files import locate, new_file
from unirecord.session import cut_lineage, new_run_id, output_root

ROUNDS = 6
#: Slots that a task computes at once.
SLOTS_TOGETHER = 1024
#: Byte vocabulary: token ids are UTF-8 bytes. These two bytes never occur in UTF-8.
END_OF_TEXT, PADDING = b"\xff", b"\xfe"


class Permutation:
    """A keyed one-to-one mapping of the numbers below ``n`` onto themselves.

    A balanced Feistel network permutes the numbers of the next even count of bits. A result of
    ``n`` or more is sent through it again until it is smaller (cycle-walking).
    """

    def __init__(self, n: int, key: int):
        self.n = n
        self.half = np.uint64(max(1, -(-max(1, n - 1).bit_length() // 2)))
        self.mask = np.uint64((1 << int(self.half)) - 1)
        digest = hashlib.blake2b(key.to_bytes(16, "little", signed=True), digest_size=8 * ROUNDS).digest()
        self.keys = np.frombuffer(digest, "<u8")

    def _mixed(self, x: np.ndarray, key: np.uint64) -> np.ndarray:
        x = (x ^ key) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
        return (x ^ x >> np.uint64(32)) & self.mask

    def _walk(self, numbers: np.ndarray, forward: bool) -> np.ndarray:
        out = np.array(numbers, np.uint64)
        left = np.arange(len(out))
        while len(left):
            a, b = out[left] >> self.half, out[left] & self.mask
            for key in self.keys if forward else self.keys[::-1]:
                a, b = (b, a ^ self._mixed(b, key)) if forward else (b ^ self._mixed(a, key), a)
            out[left] = a << self.half | b
            left = left[out[left] >= self.n]
        return out.astype(np.int64)

    def slot(self, sequences: np.ndarray) -> np.ndarray:
        return self._walk(sequences, True)

    def sequence(self, slots: np.ndarray) -> np.ndarray:
        return self._walk(slots, False)


def write_shards(tokens: DataFrame, folder: str, key: int, id_col: str = "doc_id", ids_col: str = "ids",
                 bounds: DataFrame | None = None, sequence_bytes: int = 8192, slots_per_shard: int = 8192,
                 end: bytes = END_OF_TEXT, padding: bytes = PADDING) -> DataFrame:
    """Write all documents' tokens to shards in training order; returns where each sequence lies.

    ``ids_col`` holds packed token ids of fixed width; ``end``, one packed id, follows each document,
    and ``padding`` fills the last sequence of each input partition. The result has, for every sequence, its
    ``slot`` in the training order, its number ``sequence``, which rises in the order of the input, ``shard``,
    ``path``, ``byte_offset``, ``doc_ids`` (of the documents it has parts of, in order) and ``sha256`` of its
    bytes. Null ids count as empty; such a document is only an ``end``. No documents make no shards. Other
    columns are dropped. A task holds the ids of one document and the places of one shard.

    Every partition gets a range of sequence numbers before its ids are known. ``bounds`` has the same
    partitions as ``tokens``, as a selection from the same files has, and a column ``most``: the bytes that each row's
    ids take at most. The numbers are permuted over all ranges, and each shard holds those of its share
    that turn out to exist, up to ``slots_per_shard``. So ids are made once and lie on disk only in the
    shuffle and in the shards. Without ``bounds`` the ids are measured, which makes them twice.
    """
    width = len(end)
    if sequence_bytes % width or len(padding) != width:
        raise ValueError("a sequence must hold a whole number of token ids")
    rows = tokens.select(F.col(id_col).alias("id"), F.coalesce(F.col(ids_col), F.lit(b"")).alias("ids"))
    sizes = bounds if bounds is not None else rows.select(F.octet_length("ids").alias("most"))
    sizes = sizes.groupBy(F.spark_partition_id().alias("part")).agg(F.sum(F.coalesce("most", F.lit(0)) + width).alias("size"))
    ranges, count = {}, 0
    for part, size in sorted(sizes.collect()):  # one number for each partition
        first, count = count, count - (-size // sequence_bytes)
        ranges[part] = first, count
    order = Permutation(count, key)
    shared = tokens.sparkSession.sparkContext.broadcast(ranges)
    id_type = rows.schema["id"].dataType.simpleString()

    def numbered(first: int, beyond: int) -> Iterator[tuple[int, int]]:
        """Sequence numbers with their slots, many of which are computed at once."""
        for start in range(first, beyond, SLOTS_TOGETHER):
            numbers = np.arange(start, min(start + SLOTS_TOGETHER, beyond))
            yield from zip(numbers.tolist(), order.slot(numbers).tolist())

    def cut(incoming: Iterator[tuple]) -> Iterator[tuple]:
        sequences = numbered(*shared.value.get(TaskContext.get().partitionId(), (0, 0)))
        place, waiting = 0, None
        for name, ids in incoming:
            data, done = ids + end, 0
            while done < len(data):
                if not place and not (sequence := next(sequences, None)):
                    raise ValueError("a partition has more token ids than its bound or its first reading allow")
                if waiting:
                    yield waiting
                number, slot = sequence
                part = data[done:done + sequence_bytes - place]
                waiting = slot, number, place, name, part
                done, place = done + len(part), (place + len(part)) % sequence_bytes
        if waiting:
            yield *waiting[:4], waiting[4] + padding * (-place % sequence_bytes // width)

    def write(incoming: Iterator[tuple]) -> Iterator[tuple]:
        for shard, mine in itertools.groupby(incoming, lambda row: row[0] // slots_per_shard):
            path = f"{folder}/shard-{shard:08d}.bin"
            written = []
            with new_file(path) as out:
                for place, (_, parts) in enumerate(itertools.groupby(mine, lambda row: row[0])):
                    parts = list(parts)
                    data = b"".join(part[4] for part in parts)
                    if len(data) != sequence_bytes:
                        raise ValueError(f"sequence {parts[0][1]} has {len(data)} bytes: parts of it are missing")
                    out.write(data)
                    written.append((place, parts[0][1], shard, path, place * sequence_bytes,
                                    list(dict.fromkeys(part[3] for part in parts)), hashlib.sha256(data).hexdigest()))
            yield from written

    parts = map_rows(rows, cut, f"slot long, sequence long, place int, id {id_type}, part binary")
    shards = max(1, -(-count // slots_per_shard))
    dealt = parts.repartitionById(shards, (F.col("slot") / slots_per_shard).cast("int")).sortWithinPartitions("slot", "place")
    written = cut_lineage(map_rows(
        dealt, write, f"place long, sequence long, shard long, path string, byte_offset long, doc_ids array<{id_type}>, sha256 string"))
    before = F.sum("size").over(Window.orderBy("shard")) - F.col("size")  # one row for each shard
    starts = written.groupBy("shard").agg(F.count(F.lit(1)).alias("size")).select("shard", before.alias("start"))
    return written.join(starts, "shard").select(
        (F.col("start") + F.col("place")).alias("slot"), "sequence", "shard", "path", "byte_offset", "doc_ids", "sha256")


def read_slots(folder: str, first: int, count: int, sequence_bytes: int = 8192) -> Iterator[bytes]:
    """Sequences in training order from slot ``first`` on, as a training process reads them."""
    system, inner = locate(folder)
    begin = 0
    for file in sorted(system.get_file_info(FileSelector(inner)), key=lambda f: f.path):
        size = file.size // sequence_bytes if file.base_name.endswith(".bin") else 0
        start, stop = max(first, begin), min(first + count, begin + size)
        if start < stop:
            with system.open_input_file(file.path) as shard:
                shard.seek((start - begin) * sequence_bytes)
                for _ in range(start, stop):
                    yield shard.read(sequence_bytes)
        begin += size


def training_shards(spark, folder: str, key: int = 20_240_501, tokenizers: str | None = None) -> DataFrame:
    """Token ids of all documents as shards in training order, with the place of each sequence.

    Ids are little-endian unsigned integers, of two bytes if the vocabulary allows it, else of four.
    The first number that is no id of the vocabulary ends each document, the next one is padding.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ranks_path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    unused = max(read_ranks(ranks_path).values()) + 1
    dtype = "<u2" if unused + 1 < 1 << 16 else "<u4"
    end, padding = (np.array(i, dtype).tobytes() for i in (unused, unused + 1))
    # A token stands for a byte at least.
    bounds = docs.select("doc_id", (F.octet_length(F.coalesce("text", F.lit(""))) * len(end)).alias("most"))
    return write_shards(token_ids(docs, ranks_path, dtype), f"{output_root(spark)}/training_shards_{new_run_id()}", key,
                        bounds=bounds, end=end, padding=padding)
