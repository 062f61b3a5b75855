"""Quality rules: repetition counts and compression bands per document.

Repetitive text compresses far better than prose and encoded or random bytes far
worse. Each document's zstandard ratio (raw bytes / compressed bytes) must lie in the
band of its length, since short texts compress less. Fixed chunks are held to a band
of their own, so a long document cannot hide a repetitive or encoded half.

Each text is handled on its own inside Arrow batches: no shuffle, and memory bounded
by a batch. A null text counts as empty. Empty texts have all counts 0 and are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (texts up to this many bytes, least ratio, greatest ratio); None: any greater length.
COMPRESSION_BANDS = (
    (256, 0.0, 3.0),
    (1024, 1.1, 3.5),
    (4096, 1.45, 4.5),
    (16384, 1.6, 6.0),
    (None, 1.7, 8.0),
)
CHUNK_BYTES = 4096
CHUNK_BAND = (1.45, 6.0)
# Share of a document's chunks that may lie outside the chunk band.
MAX_ODD_CHUNKS = 0.25
ZSTD_LEVEL = 3

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

_BLANKS = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, ratio double, odd_chunks double, kept boolean"
)


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside ``window``-word runs that occur at least twice, the first one included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids: dict[bytes, int] = {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    if len(ids) == len(words):
        return 0
    # Number the runs of 1, 2, 4 ... words exactly: equal numbers mean equal runs.
    width = 1
    while width < window:
        step = min(width, window - width)
        pairs = codes[: len(codes) - step] * np.int64(len(words) + 1) + codes[step:]
        found, codes, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(found) == len(pairs):
            return 0
        width += step
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[codes] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def duplicate_lines(raw: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in raw.split(b"\n") if line.strip(_BLANKS)]
    return len(lines) - len(set(lines))


def _quality_udf(bands, chunk_bytes: int, chunk_band, max_odd_chunks: float):
    @F.arrow_udf(_RESULT)
    def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        packer = zstandard.ZstdCompressor(level=ZSTD_LEVEL)

        def ratio(raw) -> float:
            return len(raw) / len(packer.compress(raw)) if raw else 0.0

        def judge(raw: bytes) -> dict:
            words = raw.split()
            n = len(words)
            repeats = repeated_words(words)
            chars = sum(map(len, words))
            if not raw.isascii():
                chars = len(raw.decode("utf-8")) - sum(raw.count(bytes([b])) for b in _BLANKS)
            failed = n < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * n
            whole = ratio(raw)
            low, high = next((lo, hi) for limit, lo, hi in bands if limit is None or len(raw) <= limit)
            full = list(range(0, len(raw) - chunk_bytes + 1, chunk_bytes))
            if full and len(raw) % chunk_bytes:
                full.append(len(raw) - chunk_bytes)  # the end, which the other chunks leave out
            odd = sum(not chunk_band[0] <= ratio(raw[i : i + chunk_bytes]) <= chunk_band[1] for i in full)
            share = odd / max(1, len(full))
            return {
                "n_words": n,
                "word_chars": chars,
                "n_symbols": sum(raw.count(bytes([b])) for b in _SYMBOLS),
                "n_dup_lines": duplicate_lines(raw),
                "n_repeat_words": repeats,
                "base_failed": failed,
                "ratio": whole,
                "odd_chunks": share,
                "kept": not failed and low <= whole <= high and share <= max_odd_chunks,
            }

        for texts in batches:
            rows = [judge(raw or b"") for raw in texts.cast(pa.binary()).to_pylist()]
            yield pa.array(rows, pa.struct(_ARROW_FIELDS))

    return quality


_ARROW_FIELDS = [
    (name, {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}[kind])
    for name, kind in (field.split() for field in _RESULT.split(", "))
]


def text_quality(
    text: Column,
    bands=COMPRESSION_BANDS,
    chunk_bytes: int = CHUNK_BYTES,
    chunk_band: tuple[float, float] = CHUNK_BAND,
    max_odd_chunks: float = MAX_ODD_CHUNKS,
) -> Column:
    """A struct of the counts, the ratios and the verdict ``kept`` for a text column."""
    return _quality_udf(bands, chunk_bytes, chunk_band, max_odd_chunks)(text)


def score_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, counts, base_failed, ratio, odd_chunks, kept), one row per input row."""
    return docs.select("doc_id", text_quality(F.col(text)).alias("q")).select("doc_id", "q.*")


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows, all columns unchanged, whose text passes the quality rules."""
    return docs.where(text_quality(F.col(text))["kept"])
