"""Brute-force reference implementations of the corpus operators, for small inputs."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise

import xxhash


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def windows(items: list | bytes, width: int) -> list:
    sequence = items if isinstance(items, bytes) else tuple(items)
    return [sequence[start : start + width] for start in range(len(items) - width + 1)]


def coverage_mask(length: int, starts: list[int], width: int) -> list[bool]:
    mask = [False] * length
    for start in starts:
        mask[start : start + width] = [True] * width
    return mask


def mask_to_intervals(mask: list[bool]) -> list[tuple[int, int]]:
    runs = [
        list(positions)
        for masked, positions in groupby(range(len(mask)), mask.__getitem__)
        if masked
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def deduplicate_bytes(
    texts: list[str | None], length: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """Return each text's remaining bytes and removed intervals after dropping every copy of a repeated window."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(window for data in encoded for window in windows(data, length))
    results = []
    for data in encoded:
        mask = coverage_mask(
            len(data),
            [i for i, window in enumerate(windows(data, length)) if counts[window] > 1],
            length,
        )
        results.append(
            (
                bytes(byte for byte, masked in zip(data, mask) if not masked),
                mask_to_intervals(mask),
            )
        )
    return results


def repeated_words(
    texts: dict[int, str | None], width: int
) -> dict[int, tuple[list[bytes], list[tuple[int, int]]]]:
    """Map each document ID to its remaining words and removed intervals after dropping previously seen n-grams."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        starts = []
        for start, window in enumerate(windows(split_words(text), width)):
            if window in seen:
                starts.append(start)
            seen.add(window)
        mask = coverage_mask(len(split_words(text)), starts, width)
        results[doc_id] = [
            word for word, masked in zip(split_words(text), mask) if not masked
        ], mask_to_intervals(mask)
    return results


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    lowered = [word.lower() for word in split_words(text)]
    return set(windows(lowered, min(width, len(lowered)))) if lowered else set()


def components(nodes: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            {node: low if label == high else label for node, label in labels.items()}
            if low < high
            else labels
        )
    return labels


def jaccard_groups(
    texts: dict[int, str | None], width: int = 5, percent: int = 75
) -> dict[int, tuple[int, int]]:
    """Map each document ID to its shingle count and the smallest ID in its connected component."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}

    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and 100 * overlap >= percent * (len(a) + len(b) - overlap)

    labels = components(
        list(shingle_sets),
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ],
    )
    return {
        doc_id: (len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    }


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(windows(words, 3))
    repeated = coverage_mask(
        len(words),
        [i for i, trigram in enumerate(windows(words, 3)) if counts[trigram] > 1],
        3,
    )
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        symbol_count,
        len(lines) - len(set(lines)),
        sum(repeated),
    )


def common_subsequence(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for j, right_item in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_item == right_item
                else max(prev_row[j + 1], row[-1])
            )
    return row[-1]


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def latin_tokens(text: str | None) -> list[str]:
    return re.findall("[A-Za-z\u00c0-\u00ff]+", ascii_lower(text or ""))


def find_edit_neighbours(vocabulary: set[str]) -> dict[str, set[str]]:
    """Find each word's neighbours at edit distance 1 by trying every substitution and deletion."""
    alphabet = ["", *set("".join(vocabulary))]
    neighbours = {word: set() for word in vocabulary}
    for word in vocabulary:
        edits = {
            word[:i] + symbol + word[i + 1 :]
            for i in range(len(word))
            for symbol in alphabet
        }
        for neighbour in (edits & vocabulary) - {word}:
            neighbours[word].add(neighbour)
            neighbours[neighbour].add(word)
    return neighbours


def spelling_groups(
    occurrences: list[str], min_length: int = 6, min_count: int = 5, min_ratio: int = 5
) -> list[tuple]:
    """Return (word, preferred form, root, count, neighbour count, preferred form's count) for each eligible word."""
    counts = {
        word: count
        for word, count in Counter(occurrences).items()
        if len(word) >= min_length and count >= min_count
    }
    neighbours = find_edit_neighbours(set(counts))
    top_neighbours = {
        word: min(neighbours[word], key=lambda other: (-counts[other], other))
        for word in counts
        if neighbours[word]
    }
    preferred = {
        word: other
        for word, other in top_neighbours.items()
        if counts[other] >= min_ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred[word]) if word in preferred else word

    return [
        (
            word,
            preferred.get(word),
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(preferred.get(word)),
        )
        for word in counts
    ]


def match_url_rule(
    url: str | None, rules: list[tuple[str, str, str]]
) -> tuple[str, str, str | None, str | None]:
    """Return the URL's host and path, the longest matching rule and that rule's verdict."""
    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = ascii_lower(host), slash + path
    matches = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matches, default=(None, None))
    return host, path, rule, verdict


def markov_scores(
    accepted: set[str], rejected: set[str], texts: list[str], order: int
) -> list[float]:
    """Return each text's mean log-likelihood ratio per character under equally weighted Witten-Bell models."""

    def get_transitions(text: str) -> list[tuple[list[str], str]]:
        padded = "\x02" * order + text + "\x03"
        return [
            ([padded[i - k : i] for k in range(order + 1)], padded[i])
            for i in range(order, len(padded))
        ]

    def mean_log_likelihoods(examples: set[str]) -> list[float]:
        successors, means = defaultdict(Counter), []
        for contexts, symbol in (
            transition
            for example in examples
            for transition in get_transitions(example)
        ):
            for context in contexts:
                successors[context][symbol] += min(len(accepted), len(rejected)) / len(
                    examples
                )
        for text in texts:
            total = 0.0
            for contexts, symbol in get_transitions(text):
                probability = 1 / 256
                for counts in filter(None, map(successors.get, contexts)):
                    probability = (counts[symbol] + 8 * len(counts) * probability) / (
                        counts.total() + 8 * len(counts)
                    )
                total += math.log(probability)
            means.append(total / (len(text) + 1))
        return means

    return [
        rejected_ll - accepted_ll
        for accepted_ll, rejected_ll in zip(
            mean_log_likelihoods(accepted), mean_log_likelihoods(rejected)
        )
    ]


def weighted_lcs(left: list, weights: list[float], right: list) -> float:
    row = [0.0] * (len(right) + 1)
    for left_item, weight in zip(left, weights):
        prev_row, row = row, [0.0]
        for j, right_item in enumerate(right):
            row.append(
                max(
                    prev_row[j] + weight * (left_item == right_item),
                    prev_row[j + 1],
                    row[-1],
                )
            )
    return row[-1]


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def idf_weights(texts: list[str]) -> dict[str, float]:
    """Return each term's log inverse document frequency over 16-term passages with a stride of 8."""
    tokenized = list(filter(None, map(terms, texts)))
    passages = [
        set(tokens[i : i + 16])
        for tokens in tokenized
        for i in range(0, max(len(tokens) - 8, 1), 8)
    ]
    counts = Counter(term for passage in passages for term in passage)
    max_idf = math.log(len(passages) + 1)
    return defaultdict(
        lambda: max_idf,
        {term: max_idf - math.log(count + 1) for term, count in counts.items()},
    )


def classify_contamination(
    text: list[str],
    item: list[str],
    answer: list[str],
    weights: dict[str, float],
    config,
) -> str | None:
    """Compare a benchmark item with every window of a text and return ``quote``, ``paraphrase`` or None."""
    if len(item) < config.min_words:
        return None
    width = min(len(item), config.min_quote_words)
    if set(windows(item, width)) & set(windows(text, width)):
        return "quote"
    answer, margin = answer or item[-max(len(item) // 4, 4) :], 16 + len(item) // 4
    item_weights = [weights[term] for term in item]
    item_counts = Counter(item)
    for start in range(-(len(item) + margin) // 8 * 8, len(text) + margin, 8):
        window, answer_window = (
            text[max(start - k, 0) : max(start + len(item) + k, 0)]
            for k in (margin, margin + len(answer))
        )
        min_overlap = (
            config.min_overlap_with_answer
            if tuple(answer) in windows(answer_window, len(answer))
            else config.min_overlap
        )
        min_matches = max(8, min_overlap * len(item) - 1e-9)
        if (
            item_counts & Counter(window)
        ).total() >= min_matches and common_subsequence(item, window) >= min_matches:
            if weighted_lcs(item, item_weights, window) >= min(
                min_overlap * sum(item_weights), config.min_evidence
            ):
                return "paraphrase"
    return None


def spark_xxhash64(*values: str | int | None, salt: int | None = None) -> int:
    """Reproduce Spark's ``xxhash64`` for an optional 32-bit salt followed by strings, longs and nulls."""
    digest = (
        42
        if salt is None
        else xxhash.xxh64_intdigest(salt.to_bytes(4, "little", signed=True), 42)
    )
    for value in values:
        if value is not None:
            data = (
                value.encode()
                if isinstance(value, str)
                else value.to_bytes(8, "little", signed=True)
            )
            digest = xxhash.xxh64_intdigest(data, digest)
    return (digest + 2**63) % 2**64 - 2**63


def hash_sentence_windows(text: str) -> list[tuple[int, set[int]]]:
    """Return the paragraph index and the unigram and bigram hashes of each sentence window of up to 48 words."""
    results = []
    for paragraph_index, paragraph in enumerate(re.split(r"(?<=[.!?])\n|\n *\n", text)):
        normalized = re.sub(
            r"(version\s+|v\.?\s?)(?=[0-9])",
            " ",
            re.sub("licen[cs][a-z]*", "licen ", paragraph.lower()),
        )
        for sentence in re.split(r"[.!?]\s", normalized):
            tokens = re.findall(r"[^\W\d_]+|[0-9]+(?:\.[1-9][0-9]*)?", sentence)
            for window in (
                tokens[i : i + 48] for i in range(0, max(len(tokens) - 24, 1), 24)
            ):
                results.append(
                    (
                        paragraph_index,
                        {
                            spark_xxhash64(*ngram)
                            for ngram in [*zip(window), *pairwise(window)]
                        },
                    )
                )
    return results
