"""Criteria for benchmark leaks, and detection of leaks from one page of benchmark items in a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Row

from shardfit.llm.anchors import AnchorIndex
from shardfit.llm.arrays import sizes_to_offsets, run_offsets, span_indices
from shardfit.llm.latent import TermSpace
from shardfit.llm.passages import (
    PASSAGE_TERMS,
    STRIDE,
    PassageReader,
    Passages,
    hashes_to_slots,
)
from shardfit.llm.probes import ProbeIndex, Probes
from shardfit.llm.staging import require_positive
from shardfit.llm.subsequences import (
    PATTERN_TERMS,
    Patterns,
    lcs_length,
    weighted_lcs_score,
)

# Minimum number of shared words to rule out a chance match. Shorter items must match verbatim.
_EVIDENCE_WORDS = 8

# IDF cap for retrieval. The match rules count words, so all rarer terms get the same weight.
_SATURATED_IDF = 6.0

_PROBE_STEP = STRIDE // 2
_FRAME_STEP = PATTERN_TERMS // 2

# Sentinel cosine for candidates found only by anchor lookup.
_NOT_RETRIEVED = -1.0

# Candidate matches: text indices, positions in those texts, aligned positions in the page's terms, and cosines.
type Proposals = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for retrieving and verifying leak candidates.

    Each item is compared with sliding windows over a text. The windows have a stride of eight words and are padded
    on both sides by 16 words plus a quarter of the item's length.

    :param min_overlap: fraction of an item's words that must appear in order within a window to be a paraphrase.
    :param min_overlap_with_answer: fraction required if the item's answer also touches the window. The answer comes
        from the ``answer`` column; an item without one is a completion task, whose answer is its last quarter.
    :param min_evidence: a paraphrase must also match the same fraction of the item's weight, or at least this much
        weight. Words are weighted by log inverse passage frequency, so stop words like "the" and "of" add little.
    :param min_quote_words: number of consecutive item words that count as a leak. A full verbatim match also counts.
    :param min_words: items with fewer words are too short to be evidence and never match.
    :param min_cosine: floor on each probe's similarity threshold. Most are higher; see :class:`~.probes.ProbeIndex`.
    :param probe_recall: required recall of the vector index on the probes' hardest matches. A leak has several
        probes, so recall on leaks is much higher.
    :param exact_quotes: also look up quotes by hash, so that they do not depend on approximate retrieval.
    :param rank: dimension of the latent space, which is fitted on all passages of the page and the corpus.
    :param page_bytes: the benchmark is indexed in pages of this much text, each with its own latent space. Larger
        pages need a proportionally higher rank to limit false-positive candidates.
    :param pages_per_scan: number of pages searched per corpus scan. Each takes about 30 MB on every worker.
    """

    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.45
    min_evidence: float = 32.0
    min_quote_words: int = 13
    min_words: int = 4
    min_cosine: float = 0.3
    probe_recall: float = 0.88
    exact_quotes: bool = True
    rank: int = 128
    page_bytes: int = 320_000
    pages_per_scan: int = 12

    def __post_init__(self) -> None:
        require_positive(
            rank=self.rank, min_words=self.min_words, page_bytes=self.page_bytes
        )
        require_positive(
            pages_per_scan=self.pages_per_scan, min_quote_words=self.min_quote_words
        )
        if not 0 < self.probe_recall <= 1:
            raise ValueError(
                f"probe_recall must be above 0 and at most 1, got {self.probe_recall}"
            )

    @property
    def lowest_overlap(self) -> float:
        return min(self.min_overlap, self.min_overlap_with_answer)


class BenchmarkPage:
    """Benchmark items with a ``text`` and a possibly empty ``answer``. Items too short to search are only counted.

    Retrieval generates candidate positions. Two vectorized bounds prune nearly all of them, first by word overlap and
    then by word order. The remaining candidates are verified individually.
    """

    def __init__(
        self,
        items: Sequence[Row],
        reader: PassageReader,
        idf: np.ndarray,
        config: LeakSearchConfig,
    ):
        lengths = np.diff(
            reader.terms(pa.array([item.text for item in items], pa.string()))[1]
        )
        self.items = [
            item
            for item, length in zip(items, lengths, strict=True)
            if length >= config.min_words
        ]
        self.unsearchable = len(items) - len(self.items)
        self.search = config
        self.texts = reader.read(
            pa.array([item.text for item in self.items], pa.string())
        )
        self.answers = reader.read(
            pa.array([item.answer for item in self.items], pa.string())
        )
        self.firsts, self.lengths = self.texts.offsets[:-1], np.diff(self.texts.offsets)
        self.slots, self.completes = (
            hashes_to_slots(self.texts.terms),
            np.diff(self.answers.offsets) == 0,
        )
        self.weights = np.maximum(idf[self.slots] - 1, 0)
        # Terms outside this page never contribute to a dot product with a probe, so they need no column.
        terms = np.unique(self.slots)
        self.space = TermSpace(
            np.sqrt(np.minimum(idf, _SATURATED_IDF)),
            terms[np.argsort(idf[terms], kind="stable")],
        )
        self.probes, self.anchors = self._probes(), (
            self._anchors() if config.exact_quotes else []
        )
        self.index: ProbeIndex | None = None
        self.frames = _ItemFrames(
            self.slots, self.texts.offsets, self.completes, config
        )

    def index_probes(self, components: np.ndarray, idf: np.ndarray) -> None:
        """Index the probes in the latent space spanned by ``components``, which has one row per column of ``space``."""
        thresholds = self.search.min_cosine, self.search.probe_recall
        self.index = ProbeIndex(
            self.slots, self.probes, self.space, components, idf, *thresholds
        )

    def leaks(
        self, passages: Passages
    ) -> Iterator[tuple[int, int | None, float, bool, float | None]]:
        """Yield the text index, item id, best overlap, answer-found flag and best cosine of each leak."""
        matches: dict[tuple[int, int], tuple[float, bool, float]] = {}
        for candidates in chain(self._retrieved(passages), self._anchored(passages)):
            for text_idx, item_idx, start, cosine in self.frames.plausible(
                passages, *candidates
            ):
                overlap, has_answer, max_cosine = matches.get(
                    (text_idx, item_idx), (0.0, False, _NOT_RETRIEVED)
                )
                if (overlap, has_answer) == (1.0, True) and cosine <= max_cosine:
                    continue
                if result := self._judge(passages.terms_of(text_idx), item_idx, start):
                    matches[text_idx, item_idx] = (
                        max(overlap, result[0]),
                        has_answer or result[1],
                        max(max_cosine, cosine),
                    )
        for (text_idx, item_idx), (overlap, has_answer, max_cosine) in matches.items():
            yield text_idx, self.items[item_idx].item_id, overlap, has_answer, (
                None if max_cosine == _NOT_RETRIEVED else min(max_cosine, 1.0)
            )

    def _probes(self) -> Probes:
        """Build probes from passage-length windows, shorter windows at both item ends, and completion task answers."""
        counts = np.maximum(-(-self.lengths // _PROBE_STEP) - 1, 1)
        item_indices = np.repeat(np.arange(len(counts)), counts)
        raw_starts = _PROBE_STEP * (span_indices(0 * counts, counts) - 1)
        starts, stops = (
            np.clip(edge, 0, self.lengths[item_indices])
            for edge in (raw_starts, raw_starts + PASSAGE_TERMS)
        )
        min_overlaps = np.where(
            self.completes, self.search.min_overlap, self.search.lowest_overlap
        )
        min_overlaps = _min_overlap_words(self.lengths, min_overlaps) / self.lengths
        min_matches = np.minimum(
            np.ceil(min_overlaps[item_indices] * (stops - starts)),
            self.search.min_quote_words,
        )
        ends = self.texts.offsets[1:][self.completes]
        answer_sizes = np.minimum(
            _completion_words(self.lengths[self.completes]), PASSAGE_TERMS
        )
        offsets = self.firsts[item_indices]
        return Probes(
            *map(
                np.append,
                (offsets + starts, offsets + stops, min_matches),
                (ends - answer_sizes, ends, answer_sizes),
            )
        )

    def _anchors(self) -> list[AnchorIndex]:
        """Index every quote-length n-gram of each long item, and the rarest ``min_words``-gram of each short item."""
        quote_len = self.search.min_quote_words
        min_len = self.search.min_words
        rarity = sizes_to_offsets(np.rint(100 * self.weights).astype(np.int64))
        rarity = rarity[min_len:] - rarity[:-min_len]
        short_items = zip(
            self.firsts[self.lengths < quote_len],
            self.lengths[self.lengths < quote_len],
            strict=True,
        )
        rarest = np.array(
            [
                start + rarity[start : start + size - min_len + 1].argmax()
                for start, size in short_items
            ],
            np.int64,
        )
        anchor_specs = (
            quote_len,
            span_indices(self.firsts, np.maximum(self.lengths - quote_len + 1, 0)),
        ), (min_len, rarest)
        item_indices = np.repeat(np.arange(len(self.items)), self.lengths)
        return [
            AnchorIndex(self.texts.terms, length, starts, item_indices[starts])
            for length, starts in anchor_specs
        ]

    def _retrieved(self, passages: Passages) -> Iterator[Proposals]:
        midpoints = (self.probes.starts + self.probes.stops) // 2
        for rows, probe_indices, cosines in self.index.search(passages.slots):
            yield passages.owners[rows], passages.starts[rows] + STRIDE, midpoints[
                probe_indices
            ], cosines

    def _anchored(self, passages: Passages) -> Iterator[Proposals]:
        for index in self.anchors:
            positions, page_positions = index.hits(passages.terms)
            text_indices = np.searchsorted(passages.offsets, positions, "right") - 1
            yield text_indices, positions - passages.offsets[
                text_indices
            ], page_positions, np.full(len(positions), _NOT_RETRIEVED)

    def _judge(
        self, terms: np.ndarray, item_idx: int, start: int
    ) -> tuple[float, bool] | None:
        """Verify a candidate aligned at ``start``. Return ``(overlap, has_answer)`` for a leak, otherwise None."""
        item_terms = self.texts.terms_of(item_idx)
        config = self.search

        def get_window(padding: int) -> np.ndarray:
            return terms[
                max(start - padding, 0) : max(start + len(item_terms) + padding, 0)
            ]

        answer = self.answers.terms_of(item_idx)
        answer = (
            answer if len(answer) else item_terms[-_completion_words(len(item_terms)) :]
        )
        window = get_window(_window_padding(len(item_terms)))
        has_answer = _contains_phrase(
            get_window(_window_padding(len(item_terms)) + len(answer)), answer
        )
        if _contains_phrase(window, item_terms):
            return 1.0, has_answer
        n_matched = lcs_length(item_terms.tolist(), window.tolist())
        quote_len = config.min_quote_words
        if n_matched >= quote_len and _runs(item_terms, quote_len) & _runs(
            window, quote_len
        ):
            return n_matched / len(item_terms), has_answer
        min_overlap = config.lowest_overlap if has_answer else config.min_overlap
        if n_matched < _EVIDENCE_WORDS or n_matched / len(item_terms) < min_overlap:
            return None
        weights = self.weights[self.firsts[item_idx] :][: len(item_terms)]
        has_evidence = weighted_lcs_score(item_terms, weights, window) >= min(
            min_overlap * weights.sum(), config.min_evidence
        )
        return (n_matched / len(item_terms), has_answer) if has_evidence else None


class _ItemFrames:
    """Item patterns for vectorized matching. Long items are split into frames with 50% overlap."""

    def __init__(
        self,
        slots: np.ndarray,
        offsets: np.ndarray,
        is_completion: np.ndarray,
        config: LeakSearchConfig,
    ):
        lengths = np.diff(offsets)
        counts = np.maximum(-(-lengths // _FRAME_STEP) - 1, 1)
        self.items = np.repeat(np.arange(len(counts)), counts)
        self.starts = _FRAME_STEP * span_indices(0 * counts, counts)
        self.sizes = np.minimum(lengths[self.items] - self.starts, PATTERN_TERMS)
        self.patterns = Patterns(slots, offsets[self.items] + self.starts, self.sizes)
        # For each term in the page: its position within its item, and the frame in which it is most central.
        self.within = span_indices(0 * lengths, lengths)
        local_frames = np.clip(
            (self.within - _FRAME_STEP // 2) // _FRAME_STEP,
            0,
            np.repeat(counts - 1, lengths),
        )
        self.around = np.repeat(sizes_to_offsets(counts)[:-1], lengths) + local_frames
        self.least = _min_overlap_words(self.sizes, config.min_overlap)
        self.least_with_answer = _min_overlap_words(self.sizes, config.lowest_overlap)
        self.least_quote = min(config.min_quote_words, _FRAME_STEP // 2)
        # A k-word answer at the end of a frame has trigrams ending at the last k - 2 positions.
        n_trigrams = np.where(
            is_completion & (counts == 1),
            np.maximum(_completion_words(lengths) - 2, 0),
            0,
        )[self.items]
        self.answer_bits = (((1 << n_trigrams) - 1) << (self.sizes - n_trigrams)).view(
            np.uint64
        )

    def plausible(
        self,
        passages: Passages,
        text_indices: np.ndarray,
        positions: np.ndarray,
        page_positions: np.ndarray,
        cosines: np.ndarray,
    ) -> Iterator[tuple[int, int, int, float]]:
        """Deduplicate and prune candidates, yielding (text index, item index, start, cosine) by descending cosine."""
        if not len(text_indices):
            return
        frames, strides = (
            self.around[page_positions],
            (positions - self.within[page_positions] + STRIDE // 2) // STRIDE,
        )
        dedup_keys = (frames * len(passages.offsets) + text_indices) * (
            np.ptp(strides) + 1
        ) + strides
        order = np.argsort(dedup_keys)
        group_starts = run_offsets(dedup_keys[order])[:-1]
        cosines, unique_rows = (
            np.maximum.reduceat(cosines[order], group_starts),
            order[group_starts],
        )
        text_indices, frames, item_starts = (
            text_indices[unique_rows],
            frames[unique_rows],
            STRIDE * strides[unique_rows],
        )
        text_starts = passages.offsets[text_indices]
        text_ends = passages.offsets[text_indices + 1]
        sizes = self.sizes[frames]
        starts = text_starts + item_starts + self.starts[frames]
        windows = np.clip(
            [starts - _window_padding(sizes), starts + sizes + _window_padding(sizes)],
            text_starts,
            text_ends,
        )
        slots = hashes_to_slots(passages.terms)
        match_bits = self.patterns.present(slots, frames, *windows)
        rows = np.flatnonzero(
            self._suffice(
                frames,
                np.bitwise_count(match_bits),
                match_bits & match_bits << 1 & match_bits << 2,
            )
        )
        rows = rows[
            self._suffice(
                frames[rows],
                *self.patterns.bounds(slots, frames[rows], *windows[:, rows]),
            )
        ]
        rows = rows[np.argsort(-cosines[rows], kind="stable")]
        yield from zip(
            *(
                column[rows].tolist()
                for column in (text_indices, self.items[frames], item_starts, cosines)
            )
        )

    def _suffice(
        self, frames: np.ndarray, n_matched: np.ndarray, trigram_bits: np.ndarray
    ) -> np.ndarray:
        """Check whether ``n_matched`` shared words, with trigrams ending at ``trigram_bits``, could be a leak."""
        min_matches = np.where(
            self.answer_bits[frames] & ~trigram_bits,
            self.least[frames],
            self.least_with_answer[frames],
        )
        return (n_matched >= min_matches) | (
            np.minimum(n_matched, np.bitwise_count(trigram_bits) + 2)
            >= self.least_quote
        )


def _window_padding[T: (int, np.ndarray)](n_words: T) -> T:
    return PASSAGE_TERMS + n_words // 4


def _completion_words[T: (int, np.ndarray)](n_words: T) -> T:
    return np.minimum(np.maximum(n_words // 4, 4), n_words)


def _min_overlap_words(
    n_words: np.ndarray, min_overlap: np.ndarray | float
) -> np.ndarray:
    """Return the minimum number of shared words for a non-quote leak of an item with ``n_words`` words."""
    return np.minimum(
        np.maximum(np.ceil(min_overlap * n_words - 1e-9), _EVIDENCE_WORDS), n_words
    )


def _contains_phrase(terms: np.ndarray, phrase: np.ndarray) -> bool:
    return phrase.tobytes() in terms.tobytes()


def _runs(terms: np.ndarray, length: int) -> set[bytes]:
    data, itemsize = terms.tobytes(), terms.itemsize
    return {
        data[start : start + itemsize * length]
        for start in range(0, len(data) - itemsize * (length - 1), itemsize)
    }
