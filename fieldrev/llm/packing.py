"""Packing documents into training sequences with related documents side by side.

Documents are tokenised and dealt into shards by a lexical key.  Each shard
has an inverted index with BM25 weights.  A seed document opens a sequence,
the index returns the unused documents most like it, and these fill the
sequence greedily.  Documents may be cut, so no sequence stays half empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrev.llm.arrow_text import mix, text_blocks
from fieldrev.llm.common import read_documents
from fieldrev.llm.subwords import Subwords, piece_spans, tokenizer_file
from fieldrev.session import staged

#: The id that ends each document, and the number of ids that 16 bits hold.
END, IDS = 0, 1 << 16
K1, B = 1.2, 0.75

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def tokenize(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, ids, likeness_key, likeness_key_2)``: little-endian 16-bit ids, ended by id 0.

    The keys are the two smallest hashes of the document's ids, so documents
    with much the same vocabulary tend to share them.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(tokenizer)
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                starts, ends, pieces = piece_spans(data, offsets)
                ids, counts = subwords.encode(data, starts, ends)
                if len(ids) and ids.max() >= IDS:
                    raise ValueError("the tokenizer has ids above 65535")
                bounds = np.append(0, np.cumsum(counts))[pieces]
                rows, keys = [], []
                for low, high in zip(bounds[:-1], bounds[1:]):
                    rows.append(np.append(ids[low:high], END).astype("<u2").tobytes())
                    least = np.unique(mix(ids[low:high].astype(np.uint64) + np.uint64(1)))[:2] >> np.uint64(1)
                    keys.append((*least.tolist(), 0, 0)[:2])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(rows)), pa.array(rows, pa.binary()), *[pa.array(k, pa.int64()) for k in zip(*keys)]],
                    ["doc_id", "ids", "likeness_key", "likeness_key_2"],
                )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids binary, likeness_key long, likeness_key_2 long")


def document_frequencies(tokens: DataFrame) -> tuple[np.ndarray, int, float]:
    """In how many documents each id occurs, the number of documents, and their mean length.

    At most one row for each possible id reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n, total = np.zeros(IDS, np.int64), 0, 0
        for batch in batches:
            for ids in batch.column(0):
                ids = np.frombuffer(ids.as_buffer(), "<u2")
                found[np.unique(ids)] += 1
                n, total = n + 1, total + len(ids)
        used = np.flatnonzero(found)
        # The ids -1 and -2 carry the number of documents and of tokens.
        yield pa.RecordBatch.from_pydict({"id": np.append(used, [-1, -2]), "n": np.append(found[used], [n, total])})

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    sums = {row["id"]: row["n"] for row in rows}
    docs, total = sums.pop(-1, 0), sums.pop(-2, 0)
    found = np.zeros(IDS, np.int64)
    found[list(sums)] = list(sums.values())
    return found, docs, total / max(docs, 1)


class ShardIndex:
    """An inverted index over the documents of one shard, with BM25 weights from the whole corpus."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean_length: float):
        lengths = np.array([len(d) for d in docs])
        owner = np.repeat(np.arange(len(docs)), lengths)
        keys, times = np.unique(np.concatenate(docs).astype(np.int64) * len(docs) + owner, return_counts=True)
        terms, self.owners = np.divmod(keys, len(docs))
        norm = K1 * (1 - B + B * lengths / mean_length)
        self.weights = idf[terms] * times * (K1 + 1) / (times + norm[self.owners])
        self.bounds = np.searchsorted(terms, np.arange(IDS + 1))
        self.n = len(docs)

    def scores(self, query: np.ndarray) -> np.ndarray:
        """BM25 score of every document for the distinct ids of ``query``."""
        out = np.zeros(self.n)
        for term in np.unique(query):
            low, high = self.bounds[term], self.bounds[term + 1]
            # A document stands at most once under a term.
            out[self.owners[low:high]] += self.weights[low:high]
        return out


def _last_blocks(length: int) -> Iterator[int]:
    """The powers of two that add up to ``length``, largest first."""
    for bit in reversed(range(length.bit_length())):
        if length >> bit & 1:
            yield 1 << bit


def pack_shard(docs: list[np.ndarray], idf: np.ndarray, mean_length: float, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of ``(document, start, length)``.

    All are full, but for what remains of the shard at the end: that goes
    into sequences whose lengths are powers of two and need no padding.
    """
    lengths = np.array([len(d) for d in docs])
    for doc, n in enumerate(lengths):
        for start in range(0, n - window + 1, window):
            yield [(doc, start, window)]
    begin = lengths // window * window
    left = lengths - begin
    index, rest = ShardIndex(docs, idf, mean_length), []
    for seed in np.argsort(-left, kind="stable"):
        if not left[seed]:
            continue
        sequence, room = [(int(seed), int(begin[seed]), int(left[seed]))], window - left[seed]
        left[seed] = 0
        unused = np.flatnonzero(left)
        if room and len(unused):
            near = unused[np.argsort(-index.scores(docs[seed])[unused], kind="stable")]
            whole = np.zeros(len(near), bool)
            for i, size in enumerate(left[near].tolist()):
                if size <= room:
                    whole[i], room = True, room - size
                    sequence.append((int(near[i]), int(begin[near[i]]), size))
                    if not room:
                        break
            left[near[whole]] = 0
            for doc in near[~whole]:
                if not room:
                    break
                size = min(room, int(left[doc]))
                sequence.append((int(doc), int(begin[doc]), size))
                begin[doc], left[doc], room = begin[doc] + size, left[doc] - size, room - size
        if room:
            rest = sequence
        else:
            yield sequence
    for size in _last_blocks(sum(n for _, _, n in rest)):
        sequence = []
        while size:
            doc, start, n = rest.pop(0)
            sequence.append((doc, start, min(n, size)))
            if n > size:
                rest.insert(0, (doc, start + size, n - size))
            size -= min(n, size)
        yield sequence


def pack_documents(
    docs: DataFrame, tokenizer: str, window: int = 1024, shard_docs: int = 1024, shard_tokens: int = 4 << 20,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row for each piece of a document: where it starts there, and where it stands in which sequence.

    ``window`` must be a power of two.  A shard closes at ``shard_docs``
    documents or ``shard_tokens`` ids, whichever comes first.  A null text
    is empty and has its end id alone; repeated rows are packed each.
    """
    if window & (window - 1):
        raise ValueError("window must be a power of two")
    tokens = staged(tokenize(docs, tokenizer, doc_id, text), "tokens")
    found, n_docs, mean_length = document_frequencies(tokens)
    idf = np.log1p((n_docs - found + 0.5) / (found + 0.5))
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32

        def packed(names: list, shard: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal number
            rows = []
            for sequence in pack_shard(shard, shared.value, mean_length, window):
                offset = 0
                for doc, start, n in sequence:
                    ids = shard[doc][start : start + n].astype("<u4")
                    rows.append((names[doc], start, n, zlib.crc32(ids.tobytes()), len(shard[doc]), number, offset))
                    offset += n
                number += 1
            columns = [part.split()[0] for part in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], columns)

        names, shard, size = [], [], 0
        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(name)
                shard.append(np.frombuffer(ids.as_buffer().to_pybytes(), "<u2"))
                size += len(shard[-1])
                if len(shard) >= shard_docs or size >= shard_tokens:
                    yield packed(names, shard)
                    names, shard, size = [], [], 0
        if shard:
            yield packed(names, shard)

    order = ["likeness_key", "likeness_key_2", "doc_id"]
    dealt = tokens.repartitionByRange(*order).sortWithinPartitions(*order)
    return dealt.select("doc_id", "ids").mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 subword ids."""
    return pack_documents(read_documents(spark, data_dir), tokenizer_file())
