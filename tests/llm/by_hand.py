"""Python reference implementations of collocations, text counts, Merkle trees and fingerprints."""

import re
from collections import Counter
from functools import reduce
from hashlib import sha256
from itertools import groupby
from operator import xor

import regex
import xxhash

from tests.support import sort_rows

UINT64_MASK = 2**64 - 1


def reference_phrase_counts(rows, min_count):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        totals[lang] += 0
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercased):
            words = re.findall(r"[^\x20\x09]+", segment)
            totals[lang] += len(words)
            for length in range(1, 6):
                counts.update(
                    zip([lang] * len(words), *(words[i:] for i in range(length)))
                )
    return {
        phrase: count for phrase, count in counts.items() if count >= min_count
    }, totals


def reference_collocations(
    rows, min_count=100, max_per_lang=2000, subsumption_percent=100
):
    counts, totals = reference_phrase_counts(rows, min_count)
    subsumed = {
        subphrase
        for (lang, *words), count in counts.items()
        for start in range(len(words))
        for end in range(start + 1, len(words) + bool(start))
        if 100 * count
        >= subsumption_percent * counts[subphrase := (lang, *words[start:end])]
    }
    candidates = {lang: [] for lang in totals}
    for (lang, *words), count in counts.items():
        if len(words) > 1 and (lang, *words) not in subsumed:
            split_counts = [
                (counts[lang, *words[:split]], counts[lang, *words[split:]])
                for split in range(1, len(words))
            ]
            scores = [
                1000 * count * totals[lang] // (left * right)
                for left, right in split_counts
            ]
            left, right = split_counts[scores.index(min(scores))]
            candidates[lang].append(
                (" ".join(words), count, left, right, totals[lang], min(scores))
            )
    return [
        (lang, rank, *row)
        for lang in sorted(candidates)
        for rank, row in enumerate(
            sorted(candidates[lang], key=lambda r: (-r[5], -r[1], r[0])), 1
        )
        if rank <= max_per_lang
    ]


def reference_text_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def reference_merkle_tree(nodes):
    """Return the root hash and each leaf's proof: its (left, right) siblings at every level."""
    proofs, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index >> level
            pair_start = node_index - node_index % 2
            proof.append(
                (
                    "".join(nodes[pair_start:node_index]),
                    "".join(nodes[node_index + 1 : pair_start + 2]),
                )
            )
        nodes, level = [
            digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)
        ], level + 1
    return nodes[0], proofs


def reference_manifest(rows):
    """Return each entry's ID, leaf hash, subtree root, root hash and Merkle proof."""
    leaves = sort_rows((row[2], row[0], reference_leaf_hash(row)) for row in rows)
    groups = [list(group) for _, group in groupby(leaves, lambda leaf: leaf[0])]
    trees = [reference_merkle_tree([leaf for *_, leaf in group]) for group in groups]
    root, top_proofs = reference_merkle_tree([subroot for subroot, _ in trees])
    return [
        (doc_id, leaf, subroot, root, proof + top_proof)
        for group, (subroot, proofs), top_proof in zip(groups, trees, top_proofs)
        for (_, doc_id, leaf), proof in zip(group, proofs)
    ]


def reference_root_from_proof(node_hash, proof):
    for left, right in proof:
        node_hash = digest(left, node_hash, right)
    return node_hash


def rotate_left(value, steps):
    bits = steps * 11 % 64
    return (value << bits | value >> 64 - bits) & UINT64_MASK


def fingerprint_by_hand(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    # Spark seeds its hash with 42 and compares hashes as signed integers.
    word_hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in words]
    ngram_hashes = [
        reduce(
            xor,
            (
                rotate_left(value, 4 - i)
                for i, value in enumerate(word_hashes[start : start + 5])
            ),
        )
        for start in range(max(len(word_hashes) - 4, 1) if word_hashes else 0)
    ]
    ngram_hashes = [value - (value >> 63 << 64) for value in ngram_hashes]
    window_starts = range(max(len(ngram_hashes) - 7, 1) if ngram_hashes else 0)
    positions = {
        min(range(i, len(ngram_hashes))[:8], key=lambda p: (ngram_hashes[p], -p))
        for i in window_starts
    }
    return [(ngram_hashes[position], position) for position in sorted(positions)]


def reference_jaccard_similarity(*texts):
    left, right = ({value for value, _ in fingerprint_by_hand(text)} for text in texts)
    return len(left & right) / len(left | right) if left | right else 1
