"""Brute-force reference implementations of the exact operators, written for clarity."""

import itertools
import math
import re
import string

from tests.llm.corpus import Document

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def flags_to_spans(flags: list[bool]) -> list[dict]:
    spans, start = [], 0
    for flag, run in itertools.groupby(flags):
        end = start + len(list(run))
        if flag:
            spans.append({"start": start, "end": end})
        start = end
    return spans


def without_repeated_passages(rows: list[Document], width: int) -> list[tuple]:
    """Remove repeated passages and return ``(doc_id, n_bytes, spans, kept)`` for each row."""
    texts = [
        (math.inf if doc_key is None else doc_key, (text or "").encode())
        for doc_key, text in rows
    ]
    first_doc_by_window = {}
    for doc_key, text in sorted(texts):
        for start in range(len(text) - width + 1):
            first_doc_by_window.setdefault(text[start : start + width], doc_key)
    results = []
    for (doc_id, _), (doc_key, text) in zip(rows, texts, strict=True):
        removal_mask = [False] * len(text)
        for start in range(len(text) - width + 1):
            if first_doc_by_window[text[start : start + width]] < doc_key:
                removal_mask[start : start + width] = [True] * width
        clean_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        results.append((doc_id, len(text), flags_to_spans(removal_mask), clean_bytes))
    return results


def find_benchmark_hits(
    rows: list[Document],
    items: list[Document],
    min_words: int = 10,
    min_coverage: float = 1.0,
) -> list[tuple]:
    """Find benchmark overlap and return ``(doc_id, n_words, n_hit, spans, item_ids)`` per row."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
            )
        )

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        size = min(min_words, math.ceil(min_coverage * len(words)))
        for start in range(len(words) - size + 1 if words else 0):
            ngram_index.setdefault(words[start : start + size], set()).add(item_id)
    results = []
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words, matched_ids = tokenize(text), set()
        hit_mask = [False] * len(words)
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    hit_mask[start : start + size] = [True] * size
                    matched_ids |= ngram_index[words[start : start + size]]
        item_ids = sorted(map(str, matched_ids - {None}))
        results.append(
            (doc_id, len(words), sum(hit_mask), flags_to_spans(hit_mask), item_ids)
        )
    return results


def without_repeated_lines(
    rows: list[Document], min_lines: int, min_chars: int
) -> list[tuple]:
    """Remove repeated lines and return ``(doc_id, n_lines, removed_runs, clean_text)`` per row."""
    seen_hashes, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = tuple(text.split("\n")) if text else ()
        removal_mask = [False] * len(lines)
        for start in range(len(lines)):
            run_hash = None
            for end in range(start + 1, len(lines) + 1):
                run_hash = hash((run_hash, lines[end - 1]))
                if (
                    run_hash in seen_hashes
                    and not removal_mask[end - 1]
                    and end - start >= min_lines
                ):
                    if sum(map(len, lines[start:end])) >= min_chars:
                        removal_mask[start:end] = [True] * (end - start)
                seen_hashes.add(run_hash)
        clean_text = "\n".join(
            line
            for line, is_removed in zip(lines, removal_mask, strict=True)
            if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(lines),
            flags_to_spans(removal_mask),
            text and clean_text,
        )
    return [results[row] for row in rows]


def find_near_duplicate_groups(
    rows: list[Document], shingle_size: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    """Group by Jaccard similarity; return ``(doc_id, n_shingles, component_id, kept)`` per row."""
    shingle_sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            {" ".join(words[start : start + shingle_size]) for start in starts}
        )
    groups = [{row_index} for row_index in range(len(rows))]
    for i, j in itertools.combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        overlap = (
            len(shingle_sets[i] & shingle_sets[j])
            if 100 * min_size >= threshold_pct * max_size
            else 0
        )
        if overlap and 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
            merged = groups[i] | groups[j]
            for row_index in merged:
                groups[row_index] = merged
    results = []
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups, strict=True):
        component_id = min(
            {rows[row_index][0] for row_index in group} - {None}, default=None
        )
        results.append((doc_id, len(shingles), component_id, component_id == doc_id))
    return results
