"""Brute-force reference implementations of the operators. A corpus is a dict from document ID to text."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise

import numpy as np

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def jaccard_components(texts, shingle_words, percent):
    """Return (doc ID, shingle count, connected component, link count) for each document."""
    shingles_by_doc = {}
    inverted_index = defaultdict(set)
    for doc_id, text in texts.items():
        words = split_words((text or "").translate(_ASCII_LOWERCASE_TABLE))
        starts = range(max(1, len(words) - shingle_words + 1) if words else 0)
        shingles_by_doc[doc_id] = {
            tuple(words[start : start + shingle_words]) for start in starts
        }
        for shingle in shingles_by_doc[doc_id]:
            inverted_index[shingle].add(doc_id)

    neighbours = {}
    for doc_id, shingles in shingles_by_doc.items():
        overlaps = Counter(
            other
            for shingle in shingles
            for other in inverted_index[shingle]
            if other != doc_id
        )
        unions = {
            other: len(shingles) + len(shingles_by_doc[other]) - overlap
            for other, overlap in overlaps.items()
        }
        neighbours[doc_id] = [
            other
            for other in overlaps
            if 100 * overlaps[other] >= percent * unions[other]
        ]

    component = {}
    for root in sorted(texts):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in component:
                component[doc_id] = root
                stack += neighbours[doc_id]
    return [
        (
            doc_id,
            len(shingles_by_doc[doc_id]),
            component[doc_id],
            len(neighbours[doc_id]),
        )
        for doc_id in sorted(texts)
    ]


def remove_repeated_passages(texts, length, with_text=False):
    """Return rows of (doc ID, byte count, bytes removed, spans removed, remainder's SHA-256[, remaining text])."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in sorted(texts.items())}
    ngram_counts = Counter(
        data[start : start + length]
        for data in encoded.values()
        for start in range(len(data) - length + 1)
    )
    rows = []
    for doc_id, data in encoded.items():
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if ngram_counts[data[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        n_spans = sum(is_removed for is_removed, _ in groupby(removal_mask))
        rows.append(
            (
                doc_id,
                len(data),
                sum(removal_mask),
                n_spans,
                hashlib.sha256(remaining).hexdigest(),
            )
        )
        if with_text:
            runs = groupby(zip(data, removal_mask), key=lambda pair: pair[1])
            segments = (
                bytes(byte for byte, _ in run).decode(errors="ignore")
                for is_removed, run in runs
                if not is_removed
            )
            rows[-1] += ("".join(segments),)
    return rows


def find_secret_spans(text):
    """Return (kind, start, end) for the three base secret kinds, matching broadly and then filtering by length."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_hard_negatives(rows, is_anchor):
    """Mine triples from (ID, label, vector) rows by scoring each anchor against every other valid row."""
    valid = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triples = []
    for anchor in filter(is_anchor, valid):
        label, vector = valid[anchor]
        scores = {
            vec_id: sum(x * y for x, y in zip(vector, other))
            for vec_id, (_, other) in valid.items()
            if vec_id != anchor
        }
        ranked = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        for positive in [vec_id for vec_id in ranked if valid[vec_id][0] == label][:5]:
            pos_score = scores[positive]
            negatives = [
                vec_id
                for vec_id in ranked
                if valid[vec_id][0] != label
                and 30 * pos_score <= 100 * scores[vec_id] <= 90 * pos_score
            ]
            triples += [
                (anchor, positive, rank, vec_id, pos_score, scores[vec_id])
                for rank, vec_id in enumerate(negatives[:10], 1)
            ]
    return sorted(triples)


def group_spelling_variants(counts, ratio=10):
    """Return one spelling-variant row per word by enumerating all candidates at edit distance 1."""
    alphabet, neighbours = set("".join(counts)), {}
    for word in counts:
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {
            head + char + tail[skip:]
            for head, tail in splits
            for char in ("", *alphabet)
            for skip in (0, 1)
        }
        neighbours[word] = sorted(
            (edits & counts.keys()) - {word}, key=lambda other: (-counts[other], other)
        )
    parents = {
        word: matches[0]
        for word, matches in neighbours.items()
        if matches and counts[matches[0]] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    )


def group_exact_duplicates(texts):
    """Return rows of (doc ID, retained ID, group size, is retained, SHA-256 of the text without whitespace)."""
    normalized = {doc_id: "".join(split_words(text)) for doc_id, text in texts.items()}
    rows = []
    for doc_id in sorted(texts):
        group = [other for other in texts if normalized[other] == normalized[doc_id]]
        keep_id = min(group, key=lambda other: (-len(texts[other] or ""), other))
        rows.append(
            (
                doc_id,
                keep_id,
                len(group),
                doc_id == keep_id,
                hashlib.sha256(normalized[doc_id].encode()).hexdigest(),
            )
        )
    return rows


def min_sequence_count(lengths, capacity, loads=()):
    """Return the optimal bin-packing sequence count by trying each piece in every existing sequence and a new one."""
    if not lengths:
        return len(loads)
    candidates = (
        (*loads[:i], load + lengths[0], *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    )
    return min(
        min_sequence_count(lengths[1:], capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def line_features(text):
    """Compute the eleven features for each non-blank line."""
    lines = [line for line in text.split("\n") if split_words(line)]
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for i in range(3)
    }
    punctuation = set(".,;:?'\"()-")
    rows = []
    word_offset = 0
    char_classes = (
        string.ascii_uppercase,
        string.digits,
        punctuation,
        set(string.punctuation) - punctuation,
    )
    for line_index, line in enumerate(lines):
        content, line_words = line.strip(string.whitespace), split_words(line)
        n_bytes = len(content.encode())
        ratios = [
            *(
                sum(character in char_class for character in content) / n_bytes
                for char_class in char_classes
            ),
            1 - len(set(line_words)) / len(line_words),
            sum(left == right for left, right in pairwise(line_words))
            / len(line_words),
            len(
                repeated_positions.intersection(
                    range(word_offset, word_offset + len(line_words))
                )
            )
            / len(line_words),
        ]
        length_features = (
            math.log(len(line_words)) / 4,
            math.log(n_bytes / len(line_words)) - 2,
        )
        rows.append(
            [
                *map(math.sqrt, ratios),
                *length_features,
                content[-1] in ".?!",
                line in lines[:line_index],
            ]
        )
        word_offset += len(line_words)
    return rows


def average_language_probabilities(network, text):
    """Return the length-weighted average of the language probabilities over 128-byte windows."""
    data, mean_probs = text.encode(), 0
    for start in range(0, len(data), 128):
        window = data[start : start + 131].ljust(131, b"\xff")
        inputs = [
            np.concatenate([network.embeddings[byte] for byte in window[i : i + 4]])
            for i in range(128)
        ]
        pooled = [max(x @ weights for x in inputs) for weights in network.filters.T]
        exp_logits = np.exp(pooled @ network.output + network.bias)
        mean_probs += (
            exp_logits / exp_logits.sum() * len(data[start : start + 128]) / len(data)
        )
    return mean_probs


def find_min_determinant_subset(points, size):
    """Find the minimum covariance determinant (MCD) subset by exhaustive search."""
    subsets = (
        points[list(indices)] for indices in combinations(range(len(points)), size)
    )
    return min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
