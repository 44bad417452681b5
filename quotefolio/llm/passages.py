"""Deduplicate passages across documents using a depth-limited radix sort of suffixes.

Suffixes are sorted only by their first ``width`` bytes, called a *window*. Groups of suffixes that
compare equal correspond exactly to the duplicate windows.

Shuffling every suffix with its window would move ``width`` times the corpus size. Instead, the
leading digit of the sort is the window's minimizer signature, which consecutive suffixes share:

1. Documents are hash-partitioned into *blocks*, and signatures into *buckets*, both of fixed size.
2. Each block emits its distinct signatures. Suffixes whose signature occurs in only one block are
   sorted locally, so most of the corpus skips the next shuffle.
3. Each block deduplicates its windows and sends them to their signature's bucket, merging
   consecutive windows into one text *segment*. A bucket therefore receives a passage once per
   block, however often it occurs. To mitigate skew, the windows of a hot signature are partitioned
   individually by a hash of all their bytes.
4. Each bucket runs the remaining radix passes on the bytes, and reports back to the blocks which
   windows also occur in a document with a smaller id.

Hashes are only used for partitioning. Equality is always checked on the actual bytes.
"""

import functools
import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quotefolio.llm import radix
from quotefolio.llm.arrays import (
    run_start_mask,
    sliding_uint64,
    search_sorted_exact,
    mix,
    ranges,
    find_runs,
)
from quotefolio.llm.frames import as_arrow_function, text_bytes
from quotefolio.operators.joins import find_hot_key_hashes

# Compute signatures for this many windows at a time so that the data fits in the CPU cache.
WINDOWS_PER_BATCH = 1 << 15
# Maximum number of duplicate rows represented by one collapsed row.
MAX_COPIES = 1000
NULL_ID_SENTINEL = np.iinfo(np.int64).max

_SIGNATURE_COUNTS_SCHEMA = "bucket int, block int, mark array<int>, uses array<int>"
_SHARED_SIGNATURES_SCHEMA = (
    "block int, bucket int, mark array<int>, crowded array<boolean>"
)
_SEGMENTS_SCHEMA = "bucket int, block int, start array<int>, windows array<int>, owner array<long>, text binary"
_DUPLICATE_WINDOWS_SCHEMA = (
    "block int, bucket int, start array<int>, windows array<int>"
)
_RESULT_SCHEMA = (
    "doc_id long, copies long, n_bytes long, "
    "spans array<struct<start: long, end: long>>, kept binary"
)


def remove_repeated_passages(
    docs: DataFrame, width: int = 50, block_bytes: int = 1 << 22
) -> DataFrame:
    """Remove every ``width``-byte window that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed byte
    ranges, end-exclusive) and ``kept`` (the remaining UTF-8 bytes). A span may split a multi-byte
    character. Duplicates are detected on the original input and never cross document boundaries.

    Null text is treated as empty, and text shorter than ``width`` is unchanged. Rows with the same
    id are not deduplicated against each other. Null ids sort last. Other columns are ignored.
    ``block_bytes`` does not affect the result. Task memory is proportional to it or to the longest
    text, whichever is larger.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")
    )
    total_bytes = texts.agg(F.sum(length("text") + width)).first()[0] or 0
    sorter = _SuffixSort(
        width, total_bytes // block_bytes + 1, crowd=max(block_bytes // width, 2)
    )

    block_id = pmod(xxhash64("doc_id", "text", "salt"), lit(sorter.parts)).cast("int")
    blocks = (
        _collapse_duplicate_rows(texts).withColumn("block", block_id).groupBy("block")
    )
    counts = blocks.applyInArrow(
        as_arrow_function(sorter.report_signatures), _SIGNATURE_COUNTS_SCHEMA
    ).groupBy("bucket")
    shared = counts.applyInArrow(
        as_arrow_function(sorter.find_shared_signatures), _SHARED_SIGNATURES_SCHEMA
    ).groupBy("block")
    segments = blocks.cogroup(shared).applyInArrow(
        as_arrow_function(sorter.send_windows), _SEGMENTS_SCHEMA
    )
    duplicates = segments.groupBy("bucket").applyInArrow(
        as_arrow_function(sorter.find_later_copies), _DUPLICATE_WINDOWS_SCHEMA
    )
    deduped = blocks.cogroup(duplicates.groupBy("block")).applyInArrow(
        as_arrow_function(sorter.cut), _RESULT_SCHEMA
    )
    return deduped.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )


def _collapse_duplicate_rows(texts: DataFrame) -> DataFrame:
    """Collapse hot duplicate rows, adding a ``copies`` count and a ``salt`` for partitioning.

    Rows with the same id and text always hash to the same block. To avoid skew, heavily duplicated
    rows are aggregated into a few salted rows that each represent up to ``MAX_COPIES`` originals.
    """
    hot_hashes = find_hot_key_hashes(texts, texts.columns)
    is_hot = xxhash64(*texts.columns).isin(hot_hashes)
    regular_rows = texts.filter(~is_hot).withColumns({"salt": lit(0), "copies": lit(1)})
    salted_rows = (
        texts.filter(is_hot)
        .groupBy(texts.columns)
        .count()
        .withColumn(
            "salt", explode(sequence(lit(0), col("count") - 1, lit(MAX_COPIES)))
        )
        .withColumn("copies", least(col("count") - col("salt"), lit(MAX_COPIES)))
    )
    return regular_rows.union(salted_rows.drop("count"))


class _TextBlock:
    """A block's texts concatenated in ascending id order. Offsets are stable across stages."""

    def __init__(self, rows: pa.Table, width: int):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.width = width
        self.doc_ids = rows["doc_id"]
        self.copies = rows["copies"]
        self.data = b"".join(rows["text"].to_pylist())
        self.bounds = np.append(0, np.cumsum(pc.binary_length(rows["text"]).to_numpy()))

    def document_at(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, offsets, "right") - 1

    def owner_at(self, offsets: np.ndarray) -> np.ndarray:
        return self.doc_ids.fill_null(NULL_ID_SENTINEL).to_numpy()[
            self.document_at(offsets)
        ]

    @functools.cached_property
    def signature_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and signature of each run of same-signature windows within a document."""
        n_windows = max(len(self.data) - self.width + 1, 0)
        is_run_start = np.zeros(len(self.data) + 1, bool)
        is_run_start[self.bounds] = True
        is_run_start[np.maximum(self.bounds[1:] - self.width + 1, self.bounds[:-1])] = (
            True
        )
        run_signatures = [np.empty(0, np.uint64)]
        for start in range(0, n_windows, WINDOWS_PER_BATCH):
            end = min(start + WINDOWS_PER_BATCH, n_windows)
            # Look ahead one window to detect whether the next batch starts a new run.
            signatures = radix.compute_minimizers(
                self.data[start : end + self.width], self.width
            )
            is_run_start[start + 1 : start + len(signatures)] |= run_start_mask(
                signatures
            )[1:]
            run_signatures.append(signatures[: end - start][is_run_start[start:end]])
        starts = np.flatnonzero(is_run_start[:n_windows])
        lengths = np.diff(starts, append=n_windows)
        in_bounds = starts + self.width <= self.bounds[self.document_at(starts) + 1]
        return (
            starts[in_bounds],
            lengths[in_bounds],
            mix(np.concatenate(run_signatures)[in_bounds]),
        )

    def inner_repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets of duplicate windows in this block and of their first occurrences."""
        starts, lengths, signatures = self.signature_runs
        _, inverse, counts = np.unique(
            signatures, return_inverse=True, return_counts=True
        )
        is_periodic = lengths > self.width - radix.anchor_length(self.width) + 1
        is_candidate = (counts[inverse] > 1) | is_periodic
        windows = ranges(starts[is_candidate], lengths[is_candidate])
        first_seen = radix.min_over_equal_windows(
            self.data, windows, self.width, windows
        )
        return windows[first_seen < windows], first_seen[first_seen < windows]


@dataclass(frozen=True)
class _SuffixSort:
    """The stages of the distributed suffix sort, over ``parts`` blocks and ``parts`` buckets.

    A signature is shuffled as its bucket id and a 32-bit fingerprint (the ``mark`` column).
    Collisions only cause extra sorting. A signature that occurs more than ``crowd`` times is
    treated as a hot key (the ``crowded`` column).
    """

    width: int
    parts: int
    crowd: int

    def report_signatures(self, rows: pa.Table) -> pa.Table:
        keys = np.sort(self._address(_TextBlock(rows, self.width).signature_runs[2]))
        run_starts, counts = find_runs(keys)
        distinct = keys[run_starts]
        return _pack_by_destination(
            rows,
            "bucket",
            distinct >> 32,
            mark=_to_int32(distinct),
            uses=_to_int32(counts),
        )

    def find_shared_signatures(self, counts: pa.Table) -> pa.Table:
        fingerprints = _flatten_entries(counts, "mark")
        _, inverse, n_blocks = np.unique(
            fingerprints, return_inverse=True, return_counts=True
        )
        is_hot = np.bincount(inverse, _flatten_entries(counts, "uses")) > self.crowd
        shared = np.flatnonzero(n_blocks[inverse] > 1)
        block_ids = _entry_source_ids(counts, "block", "mark")[shared]
        return _pack_by_destination(
            counts,
            "block",
            block_ids,
            mark=fingerprints[shared],
            crowded=is_hot[inverse[shared]],
        )

    def send_windows(self, rows: pa.Table, shared: pa.Table) -> pa.Table:
        block = _TextBlock(rows, self.width)
        windows, buckets = self._route(block, shared)
        doc_indices = block.document_at(windows)
        run_starts, lengths = find_runs(
            windows - np.arange(len(windows)), buckets, doc_indices
        )
        starts = windows[run_starts]
        segments = _pack_by_destination(
            rows,
            "bucket",
            buckets[run_starts],
            start=_to_int32(starts),
            windows=_to_int32(lengths),
            owner=block.owner_at(starts),
        )
        data = np.frombuffer(block.data, np.uint8)
        texts = []
        for start, count in zip(segments["start"], segments["windows"], strict=True):
            text = data[
                ranges(
                    start.values.to_numpy(), count.values.to_numpy() + self.width - 1
                )
            ]
            texts.append(pa.compress(text, "zstd", asbytes=True))
        return segments.append_column("text", pa.array(texts, pa.binary()))

    def find_later_copies(self, segments: pa.Table) -> pa.Table:
        data = b"".join(
            pa.decompress(
                text.as_py(), (count.values.to_numpy() + self.width - 1).sum(), "zstd"
            )
            for text, count in zip(segments["text"], segments["windows"], strict=True)
        )
        lengths = _flatten_entries(segments, "windows")
        sizes = lengths + self.width - 1
        offsets = np.cumsum(sizes) - sizes
        windows = ranges(offsets, lengths)
        doc_ids = np.repeat(_flatten_entries(segments, "owner"), lengths)
        is_dup = (
            radix.min_over_equal_windows(data, windows, self.width, doc_ids) < doc_ids
        )

        dups = windows[is_dup]
        seg_ids = np.repeat(np.arange(len(lengths)), lengths)[is_dup]
        run_starts, counts = find_runs(dups - np.arange(len(dups)), seg_ids)
        seg_ids = seg_ids[run_starts]
        starts = (
            _flatten_entries(segments, "start")[seg_ids]
            + dups[run_starts]
            - offsets[seg_ids]
        )
        block_ids = _entry_source_ids(segments, "block", "start")[seg_ids]
        return _pack_by_destination(
            segments,
            "block",
            block_ids,
            start=_to_int32(starts),
            windows=_to_int32(counts),
        )

    def cut(self, rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        block = _TextBlock(rows, self.width)
        is_dup = np.zeros(len(block.data), bool)
        is_dup[
            ranges(
                _flatten_entries(duplicates, "start"),
                _flatten_entries(duplicates, "windows"),
            )
        ] = True
        dups, first_seen = block.inner_repeats()
        is_dup[dups] = is_dup[first_seen] | (
            block.owner_at(first_seen) < block.owner_at(dups)
        )

        windows = np.flatnonzero(is_dup)
        doc_indices = block.document_at(windows)
        gaps_before = np.cumsum(np.diff(windows, prepend=0) > self.width)
        run_starts, counts = find_runs(gaps_before, doc_indices)
        starts = windows[run_starts]
        ends = windows[run_starts + counts - 1] + self.width
        doc_indices = doc_indices[run_starts]
        span_offsets = np.searchsorted(doc_indices, np.arange(len(block.bounds)))

        clean_texts = []
        for doc_index, (first, last) in enumerate(itertools.pairwise(span_offsets)):
            begins = [block.bounds[doc_index], *ends[first:last]]
            stops = [*starts[first:last], block.bounds[doc_index + 1]]
            clean_texts.append(
                b"".join(block.data[part] for part in map(slice, begins, stops))
            )
        offsets = block.bounds[doc_indices]
        spans = pa.StructArray.from_arrays(
            [starts - offsets, ends - offsets], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "copies": block.copies,
                "n_bytes": np.diff(block.bounds),
                "spans": pa.ListArray.from_arrays(_to_int32(span_offsets), spans),
                "kept": pa.array(clean_texts, pa.binary()),
            }
        )

    def _address(self, signatures: np.ndarray) -> np.ndarray:
        """Return keys with the bucket id in the high 32 bits and the fingerprint in the low 32."""
        return ((signatures >> 32) % self.parts << 32 | signatures & 0xFFFFFFFF).astype(
            np.int64
        )

    def _route(
        self, block: _TextBlock, shared: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct windows that may also occur in other blocks, and their buckets."""
        starts, lengths, signatures = block.signature_runs
        keys = self._address(signatures)
        shared_keys = _entry_source_ids(shared, "bucket", "mark").astype(np.int64) << 32
        shared_keys |= _flatten_entries(shared, "mark").astype(np.uint32)
        order = np.argsort(shared_keys)
        indices = search_sorted_exact(shared_keys[order], keys)
        is_shared = indices >= 0
        windows = ranges(starts[is_shared], lengths[is_shared])
        buckets = np.repeat(keys[is_shared] >> 32, lengths[is_shared])
        is_hot = np.repeat(
            _flatten_entries(shared, "crowded")[order[indices[is_shared]]],
            lengths[is_shared],
        )

        is_first = np.ones(len(block.data), bool)
        is_first[block.inner_repeats()[0]] = False
        is_distinct = is_first[windows]
        needs_rehash = is_distinct & is_hot
        buckets[needs_rehash] = (
            self._hash_whole(block.data, windows[needs_rehash]) % self.parts
        )
        return windows[is_distinct], buckets[is_distinct]

    def _hash_whole(self, data: bytes, windows: np.ndarray) -> np.ndarray:
        chunks = sliding_uint64(data)
        hashes = np.zeros(len(windows), np.uint64)
        for depth in range(0, self.width, 8):
            hashes = mix(
                hashes + (chunks[windows + depth] << 8 * max(depth + 8 - self.width, 0))
            )
        return hashes


def _pack_by_destination(
    group: pa.Table, dest_col: str, dest_ids: np.ndarray, **entries: np.ndarray
) -> pa.Table:
    """Return one row per destination block or bucket, with the source id and lists of entries."""
    source_col = "block" if dest_col == "bucket" else "bucket"
    order = np.argsort(dest_ids, kind="stable")
    run_starts, _ = find_runs(dest_ids[order])
    offsets = _to_int32(np.append(run_starts, len(order)))
    lists = {
        name: pa.ListArray.from_arrays(offsets, arr[order])
        for name, arr in entries.items()
    }
    return pa.table(
        {
            dest_col: _to_int32(dest_ids[order[run_starts]]),
            source_col: np.full(
                len(run_starts), group[source_col][0].as_py(), np.int32
            ),
            **lists,
        }
    )


def _flatten_entries(rows: pa.Table, list_col: str) -> np.ndarray:
    return pc.list_flatten(rows[list_col]).to_numpy()


def _entry_source_ids(rows: pa.Table, source_col: str, list_col: str) -> np.ndarray:
    return np.repeat(
        rows[source_col].to_numpy(), pc.list_value_length(rows[list_col]).to_numpy()
    )


def _to_int32(values: np.ndarray) -> np.ndarray:
    return values.astype(np.int32)
