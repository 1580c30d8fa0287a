"""Store a tokenized corpus as searchable shard files, each a compressed wavelet matrix.

The corpus is a single stream of token ids in ascending ``doc_id`` order, sharded at document
boundaries. A folder holds the ``.wavelet`` files and the Parquet table ``index``, which is written
last and maps each ``file`` to its ``start`` in the stream and its number of ``tokens``.

A file contains the magic bytes, the section count, the section sizes, and the sections as
checksummed Zstandard frames: document ids, their token offsets, and the bit planes, most
significant first. All integers are 64-bit little-endian.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, shiftright

from grantloom.llm import corpus
from grantloom.llm.arrays import lengths_to_offsets, to_binary
from grantloom.llm.batches import text_batches
from grantloom.llm.task_files import read_file, write_file
from grantloom.llm.tokens import (
    ENCODE_BYTES,
    TASK_BYTES,
    DocumentEncoder,
    broadcast_vocabulary,
)
from grantloom.llm.wavelet import BitPlane, WaveletMatrix
from grantloom.operators.joins import skew_join
from grantloom.operators.ranking import sum_preceding
from grantloom.sources import files
from grantloom.sources.scratch import materialize, output_folder

_MAGIC = b"WAVELET1"
# Positions are joined to their shards on buckets (cells) of 2**20 tokens.
_CELL_BITS = 20
_SHARDS_PER_TASK = 16


class Shard(NamedTuple):
    """The contents of one shard file: document ids, their token offsets, and the tokens."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialize the shard to its file format."""
        compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
        sections = [
            compress(values.astype("<i8")) for values in (self.doc_ids, self.offsets)
        ]
        sections += [compress(plane.packed) for plane in self.tokens.planes]
        header = np.array([len(sections), *map(len, sections)], "<i8")
        return b"".join([_MAGIC, header, *sections])

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialize a shard from the contents of its file."""
        if not content.startswith(_MAGIC):
            raise ValueError("This is not a token shard.")
        sizes = np.frombuffer(
            content, "<i8", int.from_bytes(content[8:16], "little"), 16
        )
        bounds = pairwise(16 + sizes.nbytes + lengths_to_offsets(sizes))
        sections = [zstandard.decompress(content[start:end]) for start, end in bounds]
        doc_ids, offsets = (np.frombuffer(section, "<i8") for section in sections[:2])
        num_tokens = int(offsets[-1])
        planes = [
            BitPlane(np.frombuffer(section, np.uint8), num_tokens)
            for section in sections[2:]
        ]
        return cls(doc_ids, offsets, WaveletMatrix(planes))


class TokenShards:
    """Reads and searches a folder of shards. Shard files are opened only on executors."""

    def __init__(self, spark: SparkSession, folder: str):
        files.require_paths(spark, f"{folder}/index")
        self.folder = files.qualify_path(spark, folder)
        self.index = spark.read.parquet(f"{folder}/index")

    def documents(self) -> DataFrame:
        """Decode into ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""

        def decode_shard(shard: Shard, shard_start: int) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard_start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "ids": to_binary(shard.tokens.decode().astype("<u4"), shard.offsets),
            }

        return self._each_shard(
            decode_shard, "doc_id long, start long, n_tokens long, ids binary"
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token`` without decoding the shards."""
        tokens = sorted(set(tokens))

        def count_tokens(shard: Shard, _: int) -> dict:
            counts = [shard.tokens.count(token) for token in tokens]
            return {
                "token": np.array(tokens, np.int64),
                "count": np.array(counts, np.int64),
            }

        counts = self._each_shard(count_tokens, "token long, count long")
        return counts.groupBy("token").agg(F.sum("count").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return each occurrence's stream ``position``, ``doc_id`` and in-document ``offset``."""

        def find_occurrences(shard: Shard, shard_start: int) -> dict:
            positions = shard.tokens.occurrences(token)
            doc_idx = np.searchsorted(shard.offsets, positions, "right") - 1
            offset = positions - shard.offsets[doc_idx]
            return {
                "position": shard_start + positions,
                "doc_id": shard.doc_ids[doc_idx],
                "offset": offset,
            }

        return self._each_shard(
            find_occurrences, "position long, doc_id long, offset long"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token`` at each distinct ``position``, dropping out-of-range positions."""
        folder = self.folder

        def lookup_tokens(group: pa.Table) -> pa.Table:
            shard = Shard.from_bytes(read_file(f"{folder}/{group['file'][0].as_py()}"))
            local_pos = group["position"].to_numpy() - group["start"].to_numpy()
            return pa.table(
                {"position": group["position"], "token": shard.tokens.access(local_pos)}
            )

        last_pos = col("start") + col("tokens") - 1
        cells = sequence(
            shiftright("start", _CELL_BITS), shiftright(last_pos, _CELL_BITS)
        )
        lookups = positions.select(col("position").cast("long")).distinct()
        lookups = lookups.withColumn("cell", shiftright("position", _CELL_BITS))
        return (
            skew_join(lookups, self.index.withColumn("cell", explode(cells)), "cell")
            .filter(col("position").between(col("start"), last_pos))
            .groupBy("file")
            .applyInArrow(lookup_tokens, "position long, token long")
        )

    def _each_shard(
        self, shard_fn: Callable[[Shard, int], dict], schema: str
    ) -> DataFrame:
        folder = self.folder

        def process_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                shard = Shard.from_bytes(read_file(f"{folder}/{entry['file']}"))
                yield pa.record_batch(shard_fn(shard, entry["start"]))

        num_partitions = corpus.compute_num_partitions(
            self.index.sparkSession, self.index.count(), _SHARDS_PER_TASK
        )
        return self.index.repartition(num_partitions).mapInArrow(process_shards, schema)


def write_token_shards(
    docs: DataFrame,
    vocabulary_path: str,
    end_id: int,
    folder: str | None = None,
    shard_tokens: int = 1 << 20,
) -> TokenShards:
    """Tokenize each ``text`` with a vocabulary file and write the ids as shards in a new folder.

    Every document ends with ``end_id``, so a null or empty text yields one token. A shard is
    flushed once it reaches ``shard_tokens`` tokens, and documents are never split across shards.
    Rows with a null id are dropped, duplicate ids are resolved to the maximum text, other columns
    are ignored, and empty input produces an empty index.
    """
    spark = docs.sparkSession
    folder = files.create_empty_folder(spark, output_folder(spark, folder))
    docs = corpus.deduplicate_documents(corpus.select_id_and_text(docs))
    vocabulary_bc = broadcast_vocabulary(spark, vocabulary_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for shard in _fill_shards(
            batches, DocumentEncoder(vocabulary_bc.value, end_id), shard_tokens
        ):
            # The file name determines the content, so writes are idempotent across task attempts.
            file_name = f"docs_{shard.doc_ids[0]}_{shard.doc_ids[-1]}.wavelet"
            write_file(f"{folder}/{file_name}", shard.to_bytes())
            entry = {
                "part": partition_id,
                "before": token_offset,
                "file": file_name,
                "tokens": len(shard.tokens),
            }
            yield pa.RecordBatch.from_pylist([entry])
            token_offset += len(shard.tokens)

    num_partitions = corpus.compute_num_partitions(
        spark, corpus.measure_corpus_size(docs)[1], TASK_BYTES
    )
    with corpus.workspace(spark):
        manifest = materialize(
            docs.repartitionByRange(num_partitions, "doc_id")
            .sortWithinPartitions("doc_id")
            .mapInArrow(
                write_partition, "part long, before long, file string, tokens long"
            )
        )
        totals = manifest.groupBy("part").agg(F.sum("tokens").alias("total"))
        partition_starts = totals.withColumn(
            "part_start", sum_preceding("total", Window.orderBy("part"))
        )
        shard_start = (col("part_start") + col("before")).alias("start")
        index = manifest.join(partition_starts, "part").select(
            "file", shard_start, "tokens"
        )
        index.write.parquet(f"{folder}/index")
    return TokenShards(spark, folder)


def _fill_shards(
    batches: Iterable[pa.RecordBatch], encoder: DocumentEncoder, shard_tokens: int
) -> Iterator[Shard]:
    buffer, num_tokens = [], 0
    for batch in text_batches(batches, min(ENCODE_BYTES, shard_tokens)):
        ids, offsets = encoder.encode(batch["text"])
        buffer.append((batch["doc_id"].to_numpy(), np.diff(offsets), ids))
        num_tokens += len(ids)
        if num_tokens >= shard_tokens:
            yield _build_shard(buffer)
            buffer, num_tokens = [], 0
    if buffer:
        yield _build_shard(buffer)


def _build_shard(encoded_batches: list[tuple]) -> Shard:
    doc_ids, lengths, ids = map(np.concatenate, zip(*encoded_batches))
    return Shard(doc_ids, lengths_to_offsets(lengths), WaveletMatrix.of(ids))
