"""Brute-force reference implementations of the corpus operators."""

import itertools
import re
from fractions import Fraction


def shingles(words, width):
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_near_duplicate_clusters(rows, width, threshold):
    shingled_docs = [
        (doc_id, shingles((text or "").encode().lower().split(), width))
        for doc_id, text in rows
    ]
    candidates = [
        (doc_id, ngrams)
        for doc_id, ngrams in shingled_docs
        if doc_id is not None and ngrams
    ]
    edges = [
        (a, b)
        for (a, ngrams_a), (b, ngrams_b) in itertools.combinations(candidates, 2)
        if len(ngrams_a & ngrams_b)
        >= Fraction(str(threshold)) * len(ngrams_a | ngrams_b)
    ]
    labels = find_connected_components([doc_id for doc_id, _ in rows], edges)
    return [
        (doc_id, len(ngrams), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, ngrams in shingled_docs
    ]


def contamination(docs, items, width=5, threshold=0.8):
    def tokenize(text):
        return re.findall(r"[^\s!-/:-@\[-`{-~]+", (text or "").lower(), re.ASCII)

    shingled_items = [
        (item_id, shingles(tokenize(text), width))
        for item_id, text in set(items)
        if tokenize(text)
    ]
    widths = {len(min(ngrams)) for _, ngrams in shingled_items}
    matches = []
    for doc_id, text in docs:
        doc_ngrams = set().union(*(shingles(tokenize(text), size) for size in widths))
        scores = (
            (item_id, Fraction(len(ngrams & doc_ngrams), len(ngrams)))
            for item_id, ngrams in shingled_items
        )
        matches += [
            (doc_id, item_id, float(s))
            for item_id, s in scores
            if s >= Fraction(str(threshold))
        ]
    return matches


def without_repeats(rows, min_bytes=50):
    """Deduplicate passages, returning (doc_id, byte count, kept bytes, removed spans) per row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - min_bytes + 1):
            first_doc_by_window.setdefault(data[start : start + min_bytes], doc_id)
    results = []
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(0 if doc_id is None else len(data) - min_bytes + 1):
            if first_doc_by_window[data[start : start + min_bytes]] < doc_id:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                kept_bytes,
                [m.span() for m in re.finditer(b"\1+", removal_mask)],
            )
        )
    return results


def find_known_secrets(text, whole_matches=False):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    searches = [
        (
            "assign",
            re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII),
            2,
            6,
        ),
        ("access", re.finditer("AKIA[A-Z0-9]+", text), 0, 20),
        ("hex", re.finditer("[0-9a-f]+", text), 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, matches, group, min_length in searches
        for match in matches
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def top_inner_products(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results
