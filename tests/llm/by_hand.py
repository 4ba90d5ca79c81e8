"""Naive pure-Python reference implementations of the corpus operators, used as test oracles."""

import math
import operator
import re
from collections import Counter
from fractions import Fraction
from hashlib import sha256
from itertools import combinations, groupby

import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def deduplicate_words(rows, size=13):
    """Return the words of each (doc_id, text), minus n-grams that occur in an earlier document."""
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank = {}
    for rank, words in ranked_docs:
        for i in range(len(words) - size + 1):
            ngram = tuple(words[i : i + size])
            min_rank[ngram] = min(rank, min_rank.get(ngram, rank))
    deduplicated = []
    for rank, words in ranked_docs:
        removed_indices = set()
        for i in range(len(words) - size + 1):
            if min_rank[tuple(words[i : i + size])] < rank:
                removed_indices.update(range(i, i + size))
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    return deduplicated


def simhash(text, size=4):
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - size + 1, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    for left, right in combinations(labels, 2):
        if labels[left] != labels[right] and has_edge(left, right):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def best_fit_decreasing(lengths, capacity):
    """Return the number of bins used by best-fit-decreasing bin packing."""
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        candidates = [free for free in free_capacities if free >= length]
        if candidates:
            free_capacities.remove(min(candidates))
        free_capacities.append(min(candidates, default=capacity) - length)
    return len(free_capacities)


def leave_one_out_losses(rows, target, order, min_share, smoothing):
    """Return each (doc_id, text)'s loss under target and background models fit on other texts."""
    texts = {text or "" for _, text in rows}
    target = {text or "" for doc_id, text in rows if doc_id in target}
    word_counts = Counter(word for text in texts for word in split_words(text))
    min_count = max(2, min_share * word_counts.total())
    vocabulary = {word for word, count in word_counts.items() if count >= min_count}

    def extract_ngrams(text):
        tokens = [
            word if word in vocabulary else " unknown" for word in split_words(text)
        ]
        padded = [" edge"] * order + tokens + [" edge"]
        ends = range(order + 1, len(padded) + 1)
        return [
            [tuple(padded[end - n : end]) for n in range(order + 1)] for end in ends
        ]

    counts_per_text = [
        Counter(ngram for ngrams in extract_ngrams(text) for ngram in ngrams)
        for text in texts
    ]
    target_counts = Counter()
    background_counts = Counter()
    for text, counts in zip(texts, counts_per_text):
        background_counts.update(counts)
        target_counts.update(counts if text in target else {})

    def compute_loss(text, model, held_out, scale):
        bits = 0
        for ngrams in extract_ngrams(text):
            probability = 1 / (len(vocabulary) + 2)
            for ngram in ngrams[1:]:
                context = ngram[-2:-1] if set(ngram[:-1]) == {" edge"} else ngram[:-1]
                ngram_count, context_count = (
                    scale * (model[key] - held_out[key]) for key in (ngram, context)
                )
                probability = (ngram_count + smoothing * probability) / (
                    context_count + smoothing
                )
            bits -= math.log2(probability)
        return bits / len(extract_ngrams(text))

    losses = {}
    for text, counts in zip(texts, counts_per_text):
        held_out = counts if text in target else Counter()
        scale = (target_counts[()] - held_out[()] + 1) / (
            background_counts[()] - counts[()] + 1
        )
        losses[text] = compute_loss(text, target_counts, held_out, 1), compute_loss(
            text, background_counts, counts, scale
        )
    return [losses[text or ""] for _, text in rows]


def find_periodic_runs(words, min_words=6, min_repeats=4):
    """Return the (start, length, period) of every periodic run, using brute-force search."""
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(map(operator.eq, words, words[period:])):
            group_size = len(list(group))
            span = words[start : start + group_size + period] if is_match else []
            if len(span) >= max(min_words, min_repeats * period):
                if all(span[shift:] != span[:-shift] for shift in range(1, period)):
                    runs.append((start, len(span), period))
            start += group_size
    return sorted(runs)


def collapse_runs(words, runs):
    removed_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in removed_indices)


def summarize_runs(doc_id, words):
    runs = find_periodic_runs(words)
    top_run = min(
        runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    digests = (
        sha256(text.encode()).hexdigest()
        for text in (serialized_runs, collapse_runs(words, runs))
    )
    return doc_id, len(runs), *top_run_stats, *digests
