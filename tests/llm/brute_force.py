"""Brute-force reference implementations of the corpus operators."""

import hashlib
import itertools
import re
from collections import defaultdict
from fractions import Fraction

import numpy as np


def encode_utf8(text):
    return (text or "").encode()


def compute_duplicate_byte_masks(texts, window_size):
    """Scan the texts in order and mask the bytes covered by a previously seen window."""
    seen, masks = set(), []
    for content in map(encode_utf8, texts):
        masks.append(np.zeros(len(content), bool))
        for start in range(len(content) - window_size + 1):
            if (window := content[start : start + window_size]) in seen:
                masks[-1][start : start + window_size] = True
            seen.add(window)
    return masks


def mask_to_spans(mask):
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return list(map(tuple, boundaries.reshape(-1, 2).tolist()))


def build_repeat_report(docs, window_size):
    docs = sorted(docs)
    for (doc_id, text), mask in zip(
        docs, compute_duplicate_byte_masks([text for _, text in docs], window_size)
    ):
        deduplicated = np.frombuffer(encode_utf8(text), np.uint8)[~mask].tobytes()
        yield doc_id, len(mask), mask.sum(), len(mask_to_spans(mask)), hashlib.sha256(
            deduplicated
        ).hexdigest()


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def extract_shingles(text, shingle_size):
    words = encode_utf8(text).lower().split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def build_near_duplicate_report(docs, shingle_size, min_jaccard):
    shingles = {doc_id: extract_shingles(text, shingle_size) for doc_id, text in docs}
    threshold = Fraction(min_jaccard)
    edges = [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(shingles.items(), 2)
        if len(left) < 2 * len(right) < 4 * len(left)
        and (n_shared := len(left & right))
        and n_shared >= threshold * (len(left) + len(right) - n_shared)
    ]
    roots = find_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def build_vector_duplicate_report(vectors, min_cosine):
    """Group the rows of a matrix by all-pairs cosine similarity, using row indices as IDs."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (row, adjacency[row].sum(), root, root == row) for row, root in roots.items()
    ]


def compute_contamination(text, items, window):
    """Return the word count, contaminated word count, matching item IDs and byte spans."""
    word_pattern = re.compile(rb"[0-9a-z\x80-\xff]+")
    ngram_index = defaultdict(set)
    for item_id, item_text in items:
        words = word_pattern.findall(encode_utf8(item_text).lower())
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[tuple(words[start : start + window])].add(item_id)
    matches = list(word_pattern.finditer(encode_utf8(text).lower()))
    words = [match[0] for match in matches]
    hit_mask = np.zeros(len(matches), bool)
    matched_ids = set()
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + length])):
                hit_mask[start : start + length] = True
                matched_ids |= item_ids
    spans = [
        (matches[first].start(), matches[end - 1].end())
        for first, end in mask_to_spans(hit_mask)
    ]
    return len(words), hit_mask.sum(), sorted(map(str, matched_ids - {None})), spans
