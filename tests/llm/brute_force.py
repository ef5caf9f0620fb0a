"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import compress

import numpy as np

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def count_words_in_repeated_ngrams(words: Sequence[str], ngram_size: int) -> int:
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(ngram_size)
        }
    )


def longest_repeat(words: Sequence[str], min_length: int) -> int:
    length = min_length
    while count_words_in_repeated_ngrams(words, length):
        length += 1
    return length - 1 if length > min_length else 0


def passes_quality_rules(text: str | None) -> bool:
    words = words_of(text)
    limits = {8: 0.3 * len(words), 4: 0.4 * len(words)}
    within_limits = all(
        count_words_in_repeated_ngrams(words, ngram_size) <= limit
        for ngram_size, limit in limits.items()
    )
    return len(words) >= 20 and within_limits and longest_repeat(words, 4) <= 250


def benchmark_hits(
    texts: Sequence[str | None], items: Sequence[tuple], ngram_size: int
) -> list[tuple[int, int, list[str]]]:
    """Return the word count, matched word count and matching benchmark item ids for each text."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_TO_LOWER)
            )
        )

    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ids_by_ngram[words[start : start + ngram_size]].add(item_id)
    lengths = {len(ngram) for ngram in ids_by_ngram}
    results = []
    for words in map(tokenize, texts):
        hit_positions, item_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ids_by_ngram[words[start : start + length]]
        results.append(
            (
                len(words),
                len(hit_positions),
                sorted(str(item_id) for item_id in item_ids - {None}),
            )
        )
    return results


def without_repeated_substrings(
    texts: Sequence[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed byte spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[start : start + length])
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[hash(data[start : start + length])] > 1:
                removed_mask[start : start + length] = b"\1" * length
        spans = [run.span() for run in re.finditer(b"\1+", removed_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removed_mask)
                    if not is_removed
                ),
            )
        )
    return results


def find_repeated_passages(
    texts: Sequence[str | None], ngram_size: int
) -> list[list[tuple[int, int]]]:
    """Return, for each text, the word spans covered by n-grams that occur more than once in the corpus."""
    hashes_per_text = [
        [hash(tuple(w[i : i + ngram_size])) for i in range(len(w) - ngram_size + 1)]
        for w in map(words_of, texts)
    ]
    counts = Counter(ngram_hash for hashes in hashes_per_text for ngram_hash in hashes)
    results = []
    for hashes in hashes_per_text:
        repeated_mask = bytearray(len(hashes) + ngram_size)
        for start in (
            i for i, ngram_hash in enumerate(hashes) if counts[ngram_hash] > 1
        ):
            repeated_mask[start : start + ngram_size] = b"\1" * ngram_size
        results.append([run.span() for run in re.finditer(b"\1+", repeated_mask)])
    return results


def without_cross_site_lines(
    rows: Sequence[tuple[str | None, str | None]], min_sites: int
) -> list[str | None]:
    """Return the text of each (text, site) row without the non-blank lines found on at least ``min_sites`` sites."""
    sites_by_line = defaultdict(set)
    for text, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(string.whitespace)].add(site)
    cross_site_lines = {
        line
        for line, sites in sites_by_line.items()
        if line and len(sites) >= min_sites
    }
    return [
        text
        and "\n".join(
            line
            for line in text.split("\n")
            if line.strip(string.whitespace) not in cross_site_lines
        )
        for text, _ in rows
    ]


def line_fingerprints(line: str) -> set[tuple[str, ...]]:
    words = tuple(words_of(line))
    if len(words) < 12:
        return {("whole", *words)}
    ngrams = [words[start : start + 6] for start in range(len(words) - 5)]
    middle = (len(words) + 1) // 2
    halves = ngrams[:middle], ngrams[middle:]
    return {
        ngrams[0],
        *(max(half, key=lambda ngram: len("".join(ngram).encode())) for half in halves),
        ngrams[-1],
    }


def remove_boilerplate_keep_reprints(
    rows: Sequence[tuple[str, str | None]], min_sites: int
) -> list[str]:
    """Return the text of each (text, site) row with boilerplate lines removed and reprinted content preserved."""

    def find_cross_site_values(pairs: Iterable[tuple]) -> set:
        return {
            value
            for value, n_sites in Counter(value for value, _ in set(pairs)).items()
            if n_sites >= min_sites
        }

    lines = {
        text: [line.strip(string.whitespace) for line in text.split("\n")]
        for text, _ in rows
    }
    common_lines = find_cross_site_values(
        (line, site) for text, site in rows for line in lines[text] if line
    )
    candidates = [
        (text, site) for text, site in rows if common_lines.intersection(lines[text])
    ]
    common_fingerprints = find_cross_site_values(
        (fp, site)
        for text, site in candidates
        for line in lines[text]
        for fp in line_fingerprints(line)
    )
    originals = set()
    for text, _ in candidates:
        original_word_counts = [
            len(words_of(line))
            for line in lines[text]
            if common_fingerprints.isdisjoint(line_fingerprints(line))
        ]
        if max(
            50 * sum(n for n in original_word_counts if n >= 12),
            2 * sum(original_word_counts),
        ) >= len(words_of(text)):
            originals.add(text)
    lines_in_originals = [
        (line, site)
        for text, site in candidates
        if text in originals
        for line in lines[text]
    ]
    counts_in_originals = Counter(line for line, _ in lines_in_originals)
    total_counts = Counter(line for text, _ in rows for line in lines[text])
    boilerplate = {
        line
        for line in common_lines & find_cross_site_values(lines_in_originals)
        if 10 * counts_in_originals[line] >= total_counts[line]
    }
    lines_to_drop = {
        text: common_lines if text in originals else boilerplate for text in lines
    }
    return [
        "\n".join(
            compress(
                text.split("\n"),
                (line not in lines_to_drop[text] for line in lines[text]),
            )
        )
        for text, _ in rows
    ]


def shingle_set(text: str | None, shingle_size: int) -> frozenset[tuple[str, ...]]:
    words = words_of((text or "").translate(_TO_LOWER))
    return frozenset(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
        if words
    )


def near_duplicate_groups(
    rows: Sequence[tuple[int | None, str | None]], shingle_size: int, threshold: str
) -> list[tuple]:
    """Group (id, text) rows by Jaccard similarity and return (id, shingle count, group's min id, id == min id) per row."""
    shingle_sets = [shingle_set(text, shingle_size) for _, text in rows]
    min_jaccard = Fraction(threshold)
    groups = [{i} for i in range(len(rows))]
    for a, left in enumerate(shingle_sets):
        for b, right in enumerate(shingle_sets[:a]):
            n_shared = len(left & right)
            if (
                n_shared
                and n_shared >= min_jaccard * (len(left) + len(right) - n_shared)
                and groups[a] is not groups[b]
            ):
                groups[a] |= groups[b]
                for member in groups[b]:
                    groups[member] = groups[a]
    min_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def personalized_pagerank(
    links: set[tuple[str, str]], seeds: set[str], damping: float, iterations: int
) -> Counter:
    """Return personalized PageRank scores after the given number of iterations, with each seed initialized to 1."""
    out_degrees = Counter(src for src, _ in links)
    deltas = Counter(seeds)
    scores = Counter(seeds)
    for _ in range(iterations):
        previous_deltas, deltas = deltas, Counter()
        for src, dst in links:
            deltas[dst] += damping * previous_deltas[src] / out_degrees[src]
        scores.update(deltas)
    return scores


def capped_targets(sizes: dict, weights: dict, total: float, max_epochs: int) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (
            (total - sum(capped.values())) / sum(weights[source] for source in uncapped)
            if uncapped
            else 0
        )
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if weights[source] * scale > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | {source: weights[source] * scale for source in uncapped}
        capped |= newly_capped


def find_periodic_runs(
    words: Sequence, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for each periodic run, sorted by start and then period."""
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = bytes(a == b for a, b in zip(words, words[period:]))
        for match in re.finditer(
            b"\1{%d,}" % max(min_words - period, (min_repeats - 1) * period), match_mask
        ):
            periods.setdefault((match.start(), len(match[0]) + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs(words: Sequence[str], runs: Sequence[tuple[int, int, int]]) -> str:
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_positions)


def is_finite(vector: Sequence[float | None] | None) -> bool:
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def nearest_neighbors(
    queries: Sequence[tuple], rows: Sequence[tuple], k: int
) -> list[tuple[int, int, int, float]]:
    """Return (query id, rank, neighbor id, inner product) for each query's top ``k`` rows. Inputs are (id, vector) pairs."""

    def get_distinct_valid_pairs(pairs: Sequence[tuple]) -> list[tuple]:
        return sorted(
            {
                (vec_id, tuple(v))
                for vec_id, v in pairs
                if vec_id is not None and is_finite(v) and any(v)
            }
        )

    ids, vectors = map(np.array, zip(*get_distinct_valid_pairs(rows)))
    neighbors = []
    for query_id, vector in get_distinct_valid_pairs(queries):
        scores = np.cumsum(vectors * vector, axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        neighbors += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, start=1)
        ]
    return neighbors


def integer_kmeans(
    rows: Sequence[tuple], k: int, dimensions: int, iterations: int, seed: int
) -> tuple[list, list]:
    """Cluster (id, vector) rows and return (id, cluster, squared distance) per valid row, plus the final centroids."""
    quantized = [
        (vec_id, [math.floor(1024 * x) for x in v])
        for vec_id, v in rows
        if is_finite(v) and len(v) == dimensions
    ]
    shuffled = sorted(
        (vec_id is None, hashlib.sha256(f"{seed}:{vec_id}".encode()).hexdigest(), v)
        for vec_id, v in quantized
    )
    points = np.array([v for _, v in quantized])
    centroids = np.array([v for *_, v in shuffled[:k]])
    for iteration in range(iterations + 1):
        distances = np.square(points[:, None] - centroids).sum(axis=2)
        clusters = distances.argmin(axis=1)
        for cluster in set(clusters) if iteration < iterations else ():
            centroids[cluster] = (
                points[clusters == cluster].sum(axis=0) // (clusters == cluster).sum()
            )
    members = zip(
        (vec_id for vec_id, _ in quantized),
        clusters.tolist(),
        distances.min(axis=1).tolist(),
    )
    return list(members), centroids.tolist()
