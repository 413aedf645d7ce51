"""Documents as compressed token ids, readable one by one.

A store is a folder that any Spark file system can hold:

``dictionary/``  one row: the zstandard dictionary all documents share, and its hash
``packs/``       rows of about a megabyte. A pack holds the documents of one stretch of
                 the id order: their ids, token counts and ``offsets``, and ``frames``,
                 the compressed documents one after the other. ``dictionary_hash`` names
                 the dictionary that opens them.

Every document is a frame of its own, so a reader opens one short document by
its offset, without its neighbours. Parquet's statistics of ``first_id`` and
``last_id`` lead it to the right pack.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm.common import by_batch, table, tokenizer_file
from leadflow.llm.pieces import BEFORE_WORD, PieceTable, byte_batches, may_follow, word_pieces
from leadflow.session import work_dir

PACK = (
    "part int, start_in_part long, first_id long, last_id long, dictionary_hash string, width int, "
    "held long, doc_ids array<long>, n_tokens array<long>, offsets array<long>, frames binary"
)
PACK_ARROW = pa.schema(
    [("part", pa.int32()), ("start_in_part", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("dictionary_hash", pa.string()), ("width", pa.int32()), ("held", pa.int64())]
    + [(name, pa.list_(pa.int64())) for name in ("doc_ids", "n_tokens", "offsets")]
    + [("frames", pa.binary())]
)

BATCH = 4 << 20
"""Characters that are encoded together; the more, the fewer different words in all."""


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[PieceTable, int, tuple[str, ...]]:
    """Serialized ids by piece, the bytes of an id, and the special tokens; kept for the life of the worker process."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    width = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4
    special = tokenizer.get_added_tokens_decoder()
    if any(" " in token.content for token in special.values()):
        raise ValueError("texts can't be cut at spaces for a tokenizer whose special tokens contain one")
    # A byte-level vocabulary writes each byte as one character.
    vocabulary = tokenizer.get_vocab()
    n_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, "int64")
    n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
    for i, token in special.items():
        n_bytes[i] = len(token.content.encode())

    def encode(pieces: list[str]) -> Iterator[bytes]:
        # The library takes far longer for many short texts, so pieces are joined where that merges none.
        opening = [i for i, (before, piece) in enumerate(pairwise(pieces), 1) if not may_follow(piece, before)]
        for first, end in pairwise(sorted({0, *opening, *range(0, len(pieces), 1024), len(pieces)})):
            group = pieces[first:end]
            [found] = tokenizer.encode_batch_fast(["".join(group)], add_special_tokens=False)
            ids = np.array(found.ids, f"<u{width}")
            reached, wanted = np.cumsum(n_bytes[ids]), np.cumsum([len(piece.encode()) for piece in group])
            ends = np.searchsorted(reached, wanted) + 1
            if len(reached) == ends[-1] and (reached[ends - 1] == wanted).all():
                data = ids.tobytes()
                yield from (data[a:b] for a, b in pairwise([0, *(ends * width).tolist()]))
            else:  # a special token that takes up the space around it
                yield from (np.array(alone.ids, f"<u{width}").tobytes() for alone in tokenizer.encode_batch_fast(group, add_special_tokens=False))

    return PieceTable(encode), width, tuple(token.content for token in special.values())


def serialized(texts: list[str | None], path: str, end_id: int = 0) -> tuple[list[bytes], int]:
    """The ids of each text and the end id, as little-endian bytes; and the bytes of an id."""
    known, width, special = _encoder(path)
    parts: list[list[memoryview]] = [[] for _ in texts]
    for batch in byte_batches(texts, BEFORE_WORD, BATCH):
        pieces, bounds = word_pieces([part if opens else f" {part}" for _, opens, part in batch], special)
        # Each different piece is looked up once; Arrow lays out the ids of all.
        different = pieces.dictionary_encode()
        [ids] = known.look_up([different.dictionary.to_numpy(zero_copy_only=False).tolist()])
        _, offsets, data = pa.array(ids, pa.large_binary()).take(different.indices).buffers()
        for (row, _, _), (start, end) in zip(batch, pairwise(np.frombuffer(offsets, "int64")[bounds]), strict=True):
            parts[row].append(memoryview(data)[start:end])
    end = end_id.to_bytes(width, "little")
    return [b"".join([*part, end]) for part in parts], width


def train_dictionary(docs: DataFrame, tokenizer: str, samples: int = 2000, sample_ids: int = 1024, size: int = 64 << 10) -> bytes:
    """A zstandard dictionary from about ``samples`` documents' serialized ids.

    The documents are spread evenly by a hash of their ids. Each is encoded whole
    and gives ``sample_ids`` ids from its middle, so that the driver receives a few
    megabytes at most. Too few or too short samples give an empty dictionary.
    """
    share = min(1.0, samples / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("dictionary")), F.lit(1 << 30)) < int(share * (1 << 30)))

    def sample(batch: pa.RecordBatch) -> dict:
        texts, width = serialized(batch["text"].to_pylist(), tokenizer)
        starts = [max(0, (len(text) // width - sample_ids) // 2) * width for text in texts]
        return {"ids": [text[start : start + sample_ids * width] for text, start in zip(texts, starts, strict=True)]}

    rows = chosen.select("text").mapInArrow(by_batch(sample, pa.schema([("ids", pa.binary())])), "ids binary").limit(4 * samples).collect()
    found = sorted(bytes(row.ids) for row in rows)
    if len(found) < 20 or sum(map(len, found)) < 10 * 1024:
        return b""
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, found)) // 8), found).as_bytes()
    except zstandard.ZstdError:  # the samples have nothing in common
        return b""


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, pack_bytes: int = 1 << 20) -> None:
    """Encode every document, end it with ``end_id``, and store all in ascending ``doc_id`` order.

    Null ids come first. Rows that share an id are all kept, ordered by their text.
    Null and empty texts hold only the end id.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "hash string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        ids, counts, frames, held, width = [], [], [], 0, 2

        def row() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)])
            known = [i for i in ids if i is not None]
            cells = (part, before, min(known, default=None), max(known, default=None), digest, width, sum(counts), ids, counts, offsets, b"".join(frames))
            return pa.RecordBatch.from_arrays([pa.array([cell], field.type) for cell, field in zip(cells, PACK_ARROW, strict=True)], schema=PACK_ARROW)

        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                some = batch.slice(start, 1024)
                texts, width = serialized(some["text"].to_pylist(), tokenizer, end_id)
                for doc_id, text in zip(some["doc_id"].to_pylist(), texts, strict=True):
                    frames.append(compressor.compress(text))
                    ids.append(doc_id)
                    counts.append(len(text) // width)
                    held += len(frames[-1])
                    if held >= pack_bytes:
                        yield row()
                        before += sum(counts)
                        ids, counts, frames, held = [], [], [], 0
        if ids:
            yield row()
        # The process lives on, maybe for other work; the frequent pieces stay for a next part.
        _encoder(tokenizer)[0].shrink()

    order = (F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(pack, PACK).write.parquet(f"{path}/packs")


def read_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None, crc_only: bool = False) -> DataFrame:
    """Documents of a store: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (or only their ``ids_crc32``).

    ``start`` counts the ids of all documents before this one. With ``doc_ids``
    only the packs that may hold them are read, and only their frames opened.
    """
    digest, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    dictionary = bytes(dictionary)
    packs = spark.read.schema(PACK).parquet(f"{path}/packs")
    parts = packs.groupBy("part").agg(F.sum("held").alias("in_part"))  # a row for each task that wrote
    before = parts.select("part", (F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")).alias("before_part"))
    if doc_ids is not None:
        within = [(F.col("first_id") <= i) & (F.col("last_id") >= i) for i in doc_ids]
        packs = packs.where(F.lit(False) if not within else reduce(lambda a, b: a | b, within))
    wanted = None if doc_ids is None else set(doc_ids)
    last = pa.field("ids_crc32", pa.int64()) if crc_only else pa.field("ids", pa.list_(pa.int64()))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), last])

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        for batch in batches:
            for row in range(batch.num_rows):
                pack = {name: batch[name][row] for name in batch.schema.names}
                if pack["dictionary_hash"].as_py() != digest:
                    raise ValueError("the pack was written with another dictionary")
                ids, offsets = pack["doc_ids"].as_py(), pack["offsets"].as_py()
                counts = np.array(pack["n_tokens"].as_py())
                starts = pack["before_part"].as_py() + pack["start_in_part"].as_py() + np.cumsum(counts) - counts
                frames, width = memoryview(pack["frames"].as_buffer()), pack["width"].as_py()
                taken = [i for i, doc_id in enumerate(ids) if wanted is None or doc_id in wanted]
                for some in (taken[i : i + 1000] for i in range(0, len(taken), 1000)):
                    arrays = (np.frombuffer(opener.decompress(frames[offsets[i] : offsets[i + 1]]), f"<u{width}") for i in some)
                    values = [zlib.crc32(a.astype("<u4")) if crc_only else a for a in arrays]
                    columns = ([ids[i] for i in some], starts[some], counts[some], values)
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    result = "ids_crc32 long" if crc_only else "ids array<long>"
    return packs.join(F.broadcast(before), "part").mapInArrow(unpack, f"doc_id long, start long, n_tokens long, {result}")


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Store all documents as byte-level BPE ids and read back where each lies, with a checksum."""
    return stored_checksums(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def stored_checksums(docs: DataFrame, tokenizer: str) -> DataFrame:
    path = f"{work_dir(docs.sparkSession, 'token-store')}/store"
    write_store(docs, path, tokenizer)
    return read_store(docs.sparkSession, path, crc_only=True)
