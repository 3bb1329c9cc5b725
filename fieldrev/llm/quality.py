"""Document quality from a small byte-level convolutional network.

The network reads UTF-8 bytes.  Each byte has a learned vector and a mark
that is set where the text repeats itself.  Filters twelve bytes wide move
over the text in steps of four; each filter's largest response anywhere in
the document goes into one logistic unit.  Texts are read in overlapping
chunks that cover them whole, so their length doesn't bound memory.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrev.llm.arrow_text import text_blocks
from fieldrev.llm.common import read_documents

STEP, WIDTH, CHANNELS, FILTERS = 4, 12, 8, 24
CHUNK = 1 << 18
#: A byte is marked as repeated when ``RUN`` bytes equal those one period before, for a period up to ``PERIOD``.
RUN, PERIOD = 32, 40
#: Zero bytes after each text, so that no window reads two of them.
_GAP = 16


class Network(NamedTuple):
    bytes: np.ndarray  # 256 x (CHANNELS - 1)
    filters: np.ndarray  # (WIDTH * CHANNELS) x FILTERS
    shift: np.ndarray  # FILTERS
    weights: np.ndarray  # FILTERS
    bias: np.ndarray  # 1


def repeats(data: np.ndarray) -> np.ndarray:
    """Mark the bytes that end ``RUN`` bytes equal to those one period earlier."""
    marks = np.zeros(len(data), bool)
    for period in range(1, min(PERIOD, len(data) - RUN) + 1):
        same = (data[period:] == data[:-period]) & (data[period:] != 0)
        for width in (1, 2, 4, 8, 16):
            same = same[width:] & same[:-width]
        marks[period + RUN - 1 :] |= same
    return marks


def _lay_out(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into overlapping chunks, each on a multiple of ``STEP`` with zeros behind it.

    Returns the bytes, the first window of each chunk (with a final total)
    and the text that each chunk belongs to.
    """
    pieces, owner = [], []
    for text, (low, high) in enumerate(zip(offsets[:-1], offsets[1:])):
        for at in range(low, max(high, low + 1), CHUNK):
            # The overlap holds a whole repeated run, or else the last chunk's start would hide it.
            pieces.append(data[max(low, at - PERIOD - RUN - WIDTH) : min(high, at + CHUNK)])
            owner.append(text)
    windows = np.array([0, *[(len(p) + _GAP + STEP - 1) // STEP for p in pieces]]).cumsum()
    laid = np.zeros(int(windows[-1]) * STEP + WIDTH, np.uint8)
    for at, piece in zip(windows, pieces):
        laid[at * STEP : at * STEP + len(piece)] = piece
    return laid, windows, np.array(owner)


def _responses(net: Network, laid: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Filter responses of all ``n`` windows, and the byte channels they come from."""
    channels = np.empty((len(laid), CHANNELS), np.float32)
    channels[:, :-1] = net.bytes[laid]
    channels[:, -1] = repeats(laid)
    steps = channels.reshape(-1, STEP * CHANNELS)
    parts = np.split(net.filters, WIDTH // STEP)
    out = sum(steps[i : i + n] @ part for i, part in enumerate(parts)) + net.shift
    # Windows that start behind a text may reach into the next one.
    out[laid[: n * STEP : STEP] == 0] = 0
    return np.maximum(out, 0, out=out), channels


def score_texts(net: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text."""
    laid, windows, owner = _lay_out(data, offsets)
    peaks = np.zeros((len(offsets) - 1, FILTERS), np.float32)
    # Memory is bounded by a few chunks at a time.
    cuts = np.flatnonzero(np.diff(windows[:-1] * STEP // CHUNK, prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(owner)]):
        first, last = windows[a], windows[b]
        out, _ = _responses(net, laid[first * STEP : last * STEP + WIDTH], last - first)
        np.maximum.at(peaks, owner[a:b], np.maximum.reduceat(out, windows[a:b] - first, axis=0))
    return 1 / (1 + np.exp(-(peaks @ net.weights + net.bias[0]).astype(np.float64)))


def _untrained(rng: np.random.Generator, share: float) -> Network:
    return Network(
        rng.normal(0, 0.5, (256, CHANNELS - 1)).astype(np.float32),
        rng.normal(0, 0.15, (WIDTH * CHANNELS, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.3, FILTERS).astype(np.float32),
        np.array([np.log(share / (1 - share))], np.float32),
    )


def train(texts: list[bytes], labels: np.ndarray, share: float, epochs: int = 12, seed: int = 7) -> Network:
    """Fit the network with Adam; ``share`` is the share of label 1 that its probabilities assume."""
    if not texts:
        # Nothing to learn from: every text scores ``share``.
        return _untrained(np.random.default_rng(seed), share)._replace(weights=np.zeros(FILTERS, np.float32))
    rng = np.random.default_rng(seed)
    net = _untrained(rng, share)
    mean = labels.mean()
    importance = np.where(labels == 1, share / max(mean, 1e-6), (1 - share) / max(1 - mean, 1e-6))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net]
    batches, step = np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 32)), 0
    for _ in range(epochs):
        for rows in (batches[i] for i in rng.permutation(len(batches))):
            chosen = [texts[i] for i in rows]
            offsets = np.array([0, *map(len, chosen)]).cumsum()
            laid, windows, owner = _lay_out(np.frombuffer(b"".join(chosen), np.uint8), offsets)
            out, channels = _responses(net, laid, windows[-1])
            # Texts for training are shorter than a chunk, so chunks and texts are the same here.
            best = np.stack([a + out[a:b].argmax(axis=0) for a, b in zip(windows[:-1], windows[1:])])
            peaks = np.take_along_axis(out, best, axis=0)
            score = 1 / (1 + np.exp(-(peaks @ net.weights + net.bias[0])))
            error = ((score - labels[rows]) * importance[rows] / len(rows)).astype(np.float32)
            back = error[:, None] * net.weights * (peaks > 0)
            places = best[..., None] * STEP + np.arange(WIDTH)
            seen = channels[places]  # texts x filters x WIDTH x CHANNELS
            to_bytes = np.zeros_like(net.bytes)
            shaped = net.filters.T.reshape(FILTERS, WIDTH, CHANNELS)
            np.add.at(to_bytes, laid[places], (back[..., None, None] * shaped)[..., :-1])
            slopes = [
                to_bytes,
                np.einsum("tf,tfwc->wcf", back, seen).reshape(net.filters.shape),
                back.sum(axis=0),
                peaks.T @ error + 1e-4 * net.weights,
                error.sum(keepdims=True),
            ]
            step += 1
            for p, g, (m, v) in zip(net, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
    max_per_class: int = 800,
    max_bytes: int = 16_384,
) -> Network:
    """Train on at most ``max_per_class`` documents of each label, 0 and 1.

    ``labels`` has ``doc_id`` and ``label``.  A hash of the ids draws the
    sample from the labels alone, so only the drawn texts are ever fetched;
    those above ``max_bytes`` bytes are left out.  If one label is missing,
    the network gives every text the other; if both are, every text scores
    0.5.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("drawn_id"), F.col(label).cast("int").alias("label")
    )
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    order = F.xxhash64("drawn_id")
    drawn = [known.where(F.col("label") == value).orderBy(order, "drawn_id").limit(max_per_class) for value in (0, 1)]
    rows = docs.join(F.broadcast(drawn[0].unionByName(drawn[1])), F.col(doc_id) == F.col("drawn_id")).select(
        order.alias("place"), "label", F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    sample = sorted(rows.where(F.octet_length("text") <= max_bytes).collect())
    share = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
    return train([row["text"].encode() for row in sample], np.array([row["label"] for row in sample], np.float64), share)


def quality_score(spark: SparkSession, net: Network, text: str = "text") -> Column:
    """The probability of label 1 for the whole text in column ``text``.  Null counts as empty."""
    shared = spark.sparkContext.broadcast(net)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [score_texts(shared.value, data, offsets) for _, data, offsets in text_blocks(texts)]
        return pa.array(np.concatenate([*scores, np.zeros(0)]))

    return score(F.col(text))


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of the id, that no label is learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_on_labels(spark: SparkSession, data_dir: str) -> Network:
    """The quality network learnt from the labelled documents that are not held out."""
    labels = read_documents(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return fit_quality(read_documents(spark, data_dir).select("doc_id", "text"), labels.select("doc_id", "quality"))


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score and verdict for every document."""
    score = quality_score(spark, train_on_labels(spark, data_dir))
    return read_documents(spark, data_dir).select("doc_id", score.alias("score")).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
