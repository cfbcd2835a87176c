"""Pack tokenised documents into fixed-length training sequences with bounded-space best fit.

Every document becomes its token ids plus an end-of-document id. A document longer than a sequence is cut into
full sequences, with the remainder as its first piece; shorter ones stay whole. Full pieces are sequences of their
own. All others go to the open sequence that they fill best. The open sequences sit in a bitset keyed by free space,
so finding the tightest one is a bit operation, and when too many are open, the fullest closes first.

Documents that come in a meaningful order are packed along it: sequence ids rise with the order, and a sequence closes
for good once ORDERED_REACH others have been started after it, so no document moves further ahead than that.

Null and empty texts are packed as a lone end-of-document id; repeated rows are packed as often as they occur; an
empty table gives an empty result. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_documents, written

SEQUENCE_TOKENS = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
#: The same vocabulary as ranks.
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = 10_000
LONG_SPACES = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")
OPEN_SEQUENCES = 4096
#: How many sequences back a document may be put when documents are packed in order.
ORDERED_REACH = 256
TOKENS_PER_TASK = 32_000_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=1)
def _encoder(tokenizer_dir: str) -> Callable[[str], list[int]]:
    """The vocabulary's tokenizer, loaded once per worker process.

    tiktoken gives the same ids in less time, but knows no added tokens and fails on very long runs of white space.
    Texts that hold either go to the tokenizer itself.
    """
    import tiktoken
    from tokenizers import Tokenizer
    with open(os.path.join(tokenizer_dir, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    quick = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, TOKENIZER_FILE))
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def encode(text: str) -> list[int]:
        if any(token in text for token in added) or (len(text) >= LONG_SPACE and LONG_SPACES.search(text)):
            return tokenizer.encode(text).ids
        return quick.encode_ordinary(text)

    return encode


def tokenize_pieces(docs: DataFrame, tokenizer_dir: str, sequence_tokens: int = SEQUENCE_TOKENS,
                    order: Sequence[str] = (), with_ids: bool = False) -> DataFrame:
    """One row per piece of every document: its place in the document, its length and a checksum of its ids.

    The whole-number columns named in `order` are kept as `order_0`, `order_1` and so on. `with_ids` adds the `ids`.
    """
    width = 4 * sequence_tokens
    places = [F.col(name).cast("long").alias(f"order_{k}") for k, name in enumerate(order)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_dir)
        for batch in batches:
            rows: list[tuple] = []
            tokens = []
            for row, text in enumerate(batch.column("text")):
                ids = np.array([*encode(text.as_py() or ""), END_ID], "<u4").tobytes()
                cuts = [0, *range(len(ids) % width or min(width, len(ids)), len(ids) + 1, width)]
                rows += [(row, k, a // 4, (b - a) // 4, zlib.crc32(ids[a:b]))
                         for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                tokens += [ids] if with_ids else []
            own, *columns = [list(c) for c in zip(*rows)] or [[]] * 5
            own = pa.array(own, pa.int64())
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(own), *[pa.array(c, k) for c, k in zip(columns, kinds)],
                 *[batch.column(f"order_{k}").take(own) for k in range(len(order))],
                 *([pa.ListArray.from_arrays(pa.array(np.cumsum([0, *columns[2]]), pa.int32()),
                                             pa.array(np.frombuffer(b"".join(tokens), np.int32)))] if with_ids else [])],
                ["doc_id", "piece", "start", "length", "ids_crc32", *[f"order_{k}" for k in range(len(order))],
                 *["ids"] * with_ids])

    schema = PIECE_SCHEMA + "".join(f", order_{k} long" for k in range(len(order))) + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text", *places).mapInArrow(cut, schema)


class OpenSequences:
    """A bounded set of partly filled sequences; `place` puts a piece where it leaves the least room.

    With a `reach`, a sequence also closes once so many others have been started after it.
    """

    def __init__(self, size: int, most_open: int, reach: int | None = None):
        self.size, self.most_open, self.count, self.started = size, most_open, 0, 0
        self.reach, self.space_of = reach, {}
        self.free_spaces = 0
        self.by_space: list[list[int]] = [[] for _ in range(size + 1)]

    def _take(self, space: int, sequence: int | None = None) -> int:
        if sequence is None:
            sequence = self.by_space[space].pop()
        else:
            self.by_space[space].remove(sequence)
        self.space_of.pop(sequence)
        if not self.by_space[space]:
            self.free_spaces &= ~(1 << space)
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence's number and the piece's offset in it."""
        fitting = self.free_spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.size, self.started
            self.started += 1
            if self.reach is not None and (late := sequence - self.reach) in self.space_of:
                self._take(self.space_of[late], late)
        left = space - length
        if left:
            self.by_space[left].append(sequence)
            self.space_of[sequence] = left
            self.free_spaces |= 1 << left
            self.count += 1
            if self.count > self.most_open:
                self._take((self.free_spaces & -self.free_spaces).bit_length() - 1)
        return sequence, self.size - space


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES,
                tokens_per_task: int = TOKENS_PER_TASK) -> DataFrame:
    """Add `sequence_id` and `offset` to every piece; `pieces` must be materialised, since its tokens are counted first.

    Pieces are dealt to tasks of about `tokens_per_task`. Each task takes a stretch of the order that the pieces carry;
    without one, the order depends on their content alone. Either way, a task that runs again packs the same way.
    """
    tasks = 1 + (pieces.agg(F.sum("length")).first()[0] or 0) // tokens_per_task
    order = [name for name in pieces.columns if name.startswith("order_")]
    if order:
        along = [*order, "doc_id", "piece"]
        dealt = pieces.repartitionByRange(tasks, *along).sortWithinPartitions(*along).drop(*order)
    else:
        dealt = pieces.repartition(tasks).sortWithinPartitions(F.xxhash64("doc_id", "piece"), "ids_crc32")
    reach = ORDERED_REACH if order else None
    ids = [name for name in pieces.columns if name == "ids"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_now = OpenSequences(sequence_tokens, open_sequences, reach)
        for batch in batches:
            placed = np.array([open_now.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(placed[:, 0]), pa.array(placed[:, 1])],
                                             [*batch.schema.names, "number", "offset"])

    packed = dealt.withColumn("task", F.spark_partition_id()).mapInArrow(
        pack, PIECE_SCHEMA + ", ids array<int>" * len(ids) + ", task int, number long, offset long")
    sequence = F.col("task").cast("long") * F.lit(1 << 40) + F.col("number")
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", sequence.alias("sequence_id"), "offset", *ids)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, order: Sequence[str] = (),
                   with_ids: bool = False) -> DataFrame:
    """Token pieces of all documents with their places in packed sequences, and `with_ids` their tokens.

    `order` names whole-number columns that put the documents in order; sequence ids then rise along it.

    `tokenizer_dir` holds the vocabulary's two files and must be readable on every executor; it defaults to the
    folder that TOKENIZER_DIR names.
    """
    pieces = tokenize_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], order=order, with_ids=with_ids)
    return pack_pieces(written(pieces, "pieces"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training sequences for the whole corpus: where each piece of each document lies."""
    return pack_documents(read_documents(spark, base_dir))
