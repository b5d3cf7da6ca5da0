"""Language identification by cross-parsing entropy (Ziv and Merhav).

Each language is modeled by a suffix automaton of its training text. A document is greedily parsed into phrases, each
the longest substring found in that text. The phrase count times the log of the training text length estimates the
cross entropy, and the language with the lowest estimate is predicted. Matching is case-insensitive, and each run of
non-letters collapses to a single space.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payvigil.llm.arrays import (
    SPACE,
    sizes_to_offsets,
    concat_ranges,
    with_memory_release,
    chunk_texts,
)
from payvigil.llm.columns import doc_id, sanitized_text

UNDETERMINED_LANGUAGE = "und"

_BATCH_BYTES = 1 << 20
_EXCERPT_CHARS = 256
_EXCERPTS_PER_DOCUMENT = 16

# Larger alphabets use binary search over sorted edges, since a dense transition table would be too large.
_MAX_DENSE_SYMBOLS = 62

# Parsing is vectorized across segments of this many characters, so the step count is independent of text length.
_SEGMENT_LENGTH = 512

# A language's odds are divided by this factor for each normalized phrase it needs beyond the best language's count.
_ODDS_PER_PHRASE = 4.0


class SuffixAutomaton(NamedTuple):
    """Accepts every substring of a text of `length` characters, using at most `2 * length` states."""

    length: int
    symbols: dict[int, int]
    states: int
    edges: np.ndarray


class _SparseTable(NamedTuple):
    """A sparse table that stores `values` at sorted flat `offsets` and falls back to per-column `defaults`."""

    offsets: np.ndarray
    values: np.ndarray
    defaults: np.ndarray

    def take(self, offsets: np.ndarray) -> np.ndarray:
        idx = np.searchsorted(self.offsets[:-1], offsets)
        return np.where(
            self.offsets[idx] == offsets,
            self.values[idx],
            self.defaults[offsets % len(self.defaults)],
        )


_TransitionTable = np.ndarray | _SparseTable


class LanguageModel(NamedTuple):
    """One automaton per language, sorted by language name. Ties are broken in that order."""

    automata: dict[str, SuffixAutomaton]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred`, `score` and `match_length` for each row, based only on its full text.

        `score` is the predicted language's share of the total odds, from 0 to 1. `match_length` is its mean phrase
        length, which is near 1 for a script not seen in training. If the text is null or has no letters, or the model
        has no languages, the prediction is `und` and both metrics are 0.
        """
        return docs.select(doc_id(), self._guess(docs).alias("guess")).select(
            "doc_id", "guess.*"
        )

    def keep_known(
        self,
        docs: DataFrame,
        languages: Sequence[str] | None = None,
        min_score: float = 0.5,
        min_match_length: float = 2.0,
    ) -> DataFrame:
        """Keep rows confidently identified as one of `languages` (default: all trained), preserving all columns."""
        predictions_df = docs.select(
            F.struct("*").alias("row"), self._guess(docs).alias("guess")
        )
        return predictions_df.filter(
            F.col("guess.lang_pred").isin(
                list(self.automata if languages is None else languages)
            )
            & (F.col("guess.score") >= min_score)
            & (F.col("guess.match_length") >= min_match_length)
        ).select("row.*")

    def _guess(self, docs: DataFrame) -> Column:
        broadcast_automata = docs.sparkSession.sparkContext.broadcast(
            {lang: tuple(automaton) for lang, automaton in self.automata.items()}
        )

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            automata = {
                lang: SuffixAutomaton(*fields)
                for lang, fields in broadcast_automata.value.items()
            }
            tables = [
                _build_parsing_table(automaton) for automaton in automata.values()
            ]
            for texts in batches:
                chunks = chunk_texts(texts, _BATCH_BYTES)
                yield pa.concat_arrays(
                    [
                        _predict_languages(texts[chunk].to_pylist(), automata, tables)
                        for chunk in chunks
                    ]
                )

        @F.arrow_udf("lang_pred string, score double, match_length double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return with_memory_release(predict_batches(batches))

        return predict(sanitized_text())


def train_language_model(
    labeled_docs: DataFrame,
    max_documents: int = 512,
    max_chars: int = 100_000,
    max_languages: int = 200,
) -> LanguageModel:
    """Train on a bounded sample of the `text` and `lang` columns, ignoring rows with no label or no letters.

    Each language uses at most `max_chars` characters, taken evenly from up to `max_documents` distinct texts sampled
    by hash. A task needs up to 500 bytes per character per language. Raises ValueError if there are more than
    `max_languages` distinct labels.
    """
    text = sanitized_text()
    passage_chars = _EXCERPT_CHARS * _EXCERPTS_PER_DOCUMENT
    start = (
        F.pmod(
            F.xxhash64(text), F.greatest(F.length(text) - passage_chars + 1, F.lit(1))
        ).cast("int")
        + 1
    )
    valid_df = labeled_docs.filter(F.col("lang").isNotNull() & text.rlike(r"\p{L}"))
    hashed_df = valid_df.select(
        F.col("lang").cast("string"),
        (F.xxhash64(text) / 2.0**64 + 0.5).alias("draw"),
        F.substring(text, start, passage_chars).alias("passage"),
    )
    doc_counts = (
        hashed_df.groupBy("lang")
        .agg(F.count_distinct("draw"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages.")
    if not doc_counts:
        return LanguageModel({})

    # Prefilter by hash with a safety margin, so only a small sample is ranked regardless of the language's size.
    cutoffs = [
        F.lit(value)
        for lang, count in doc_counts
        for value in (lang, (2 * max_documents + 50) / count)
    ]
    candidates_df = hashed_df.filter(
        F.col("draw") <= F.create_map(*cutoffs)[F.col("lang")]
    ).distinct()
    passages_by_lang = defaultdict(list)
    for language, _, passage in sorted(candidates_df.collect()):
        if len(passages_by_lang[language]) < max_documents:
            passages_by_lang[language].append(passage)
    return LanguageModel(
        {
            lang: build_suffix_automaton(_interleave_excerpts(passages, max_chars))
            for lang, passages in passages_by_lang.items()
        }
    )


def _interleave_excerpts(passages: Sequence[str], max_chars: int) -> str:
    """Concatenate excerpts from the passages in round-robin order, truncated to `max_chars`."""
    excerpts = (
        [
            passage[i : i + _EXCERPT_CHARS]
            for i in range(0, len(passage), _EXCERPT_CHARS)
        ]
        for passage in passages
    )
    return " ".join(
        excerpt for group in zip_longest(*excerpts) for excerpt in group if excerpt
    )[:max_chars]


def build_suffix_automaton(text: str) -> SuffixAutomaton:
    """Build the suffix automaton of the normalized `text`, using the online construction of Blumer et al."""
    code_points, _ = _normalize_letters([text])
    alphabet, counts = np.unique(code_points, return_counts=True)
    by_frequency = alphabet[np.argsort(-counts, kind="stable")].tolist()
    symbols = {code: rank for rank, code in enumerate(by_frequency)}

    transitions = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, depth: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        depths.append(depth)
        return len(transitions) - 1

    for symbol in map(symbols.get, code_points.tolist()):
        state, last = last, add_state({}, 0, depths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol], state = last, suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if depths[target] > depths[state] + 1:
            suffix_links[last] = suffix_links[target] = add_state(
                dict(transitions[target]), suffix_links[target], depths[state] + 1
            )
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol], state = (
                    suffix_links[last],
                    suffix_links[state],
                )
    edges = [
        (state, symbol, target)
        for state, outgoing in enumerate(transitions)
        for symbol, target in outgoing.items()
    ]
    return SuffixAutomaton(
        len(code_points), symbols, len(transitions), np.array(edges, np.int32)
    )


def _normalize_letters(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' lowercase code points, with one space around each run of letters, and the count per text."""
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), "<i4"
    )
    offsets = sizes_to_offsets([len(text) + 2 for text in texts])
    char_map = np.bincount(code_points).astype(np.int32)
    for code in np.flatnonzero(char_map).tolist():
        char_map[code] = ord(chr(code).lower()[0]) if chr(code).isalpha() else SPACE
    code_points = char_map[code_points]
    keep_mask = code_points != SPACE
    keep_mask[1:] |= code_points[:-1] != SPACE
    keep_mask[offsets[:-1]] = True
    return code_points[keep_mask], np.add.reduceat(
        keep_mask, offsets[:-1], dtype=np.int64
    )


def _build_parsing_table(automaton: SuffixAutomaton) -> _TransitionTable:
    """Build the transition table, indexed by state and symbol.

    Each entry is twice the offset of the next state's row, plus 1 if the symbol starts a new phrase. The last row is
    the no-match state. The last two columns are for unknown letters and padding.
    """
    width = len(automaton.symbols) + 2
    states, symbols, targets = automaton.edges.T.astype(np.int64)
    restart_row = np.full(width, 2 * width * automaton.states + 1, np.int64)
    restart_row[symbols[states == 0]] = 2 * width * targets[states == 0] + 1
    restart_row[-1] -= 1
    if len(automaton.symbols) > _MAX_DENSE_SYMBOLS:
        offsets = width * states + symbols
        order = np.argsort(offsets)
        return _SparseTable(offsets[order], 2 * width * targets[order], restart_row)
    table = np.tile(restart_row.astype(np.int32), (automaton.states + 1, 1))
    table[states, symbols] = 2 * width * targets
    return table


def _count_phrases(
    segments: np.ndarray, automaton: SuffixAutomaton, table: _TransitionTable
) -> np.ndarray:
    """Count the phrases in each segment. Each column of `segments` holds one segment's code points, padded with 0."""
    width = len(automaton.symbols) + 2
    code_to_symbol = np.full(
        max(segments.max(), *automaton.symbols) + 1,
        width - 2,
        np.min_scalar_type(width),
    )
    code_to_symbol[list(automaton.symbols)], code_to_symbol[0] = (
        list(automaton.symbols.values()),
        width - 1,
    )
    entries = np.full(segments.shape[1], 2 * width * automaton.states)
    phrase_counts = np.zeros(segments.shape[1], np.int32)
    for code_points in segments:
        entries = table.take((entries >> 1) + code_to_symbol.take(code_points))
        phrase_counts += entries & 1
    return phrase_counts


def _predict_languages(
    texts: Sequence[str],
    automata: dict[str, SuffixAutomaton],
    tables: list[_TransitionTable],
) -> pa.Array:
    predictions = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
    scores, match_lengths = np.zeros((2, len(texts)))
    if automata:
        code_points, lengths = _normalize_letters(texts)
        segment_offsets = sizes_to_offsets(-(-lengths // _SEGMENT_LENGTH))
        padded = np.zeros(segment_offsets[-1] * _SEGMENT_LENGTH, np.int32)
        padded[concat_ranges(segment_offsets[:-1] * _SEGMENT_LENGTH, lengths)] = (
            code_points
        )
        segments = np.ascontiguousarray(padded.reshape(-1, _SEGMENT_LENGTH).T)
        phrases_per_segment = [
            _count_phrases(segments, *parser)
            for parser in zip(automata.values(), tables)
        ]

        nonempty_idx = np.flatnonzero(lengths > 1)
        phrase_counts = np.add.reduceat(
            phrases_per_segment, segment_offsets[:-1], axis=1
        )[:, nonempty_idx]
        phrase_costs = np.array(
            [math.log(automaton.length + 1) for automaton in automata.values()]
        )
        normalized_counts = phrase_counts * (phrase_costs / phrase_costs.max())[:, None]
        best_idx = normalized_counts.argmin(axis=0)
        predictions[nonempty_idx] = np.array(list(automata), object)[best_idx]
        scores[nonempty_idx] = 1 / (
            _ODDS_PER_PHRASE ** (normalized_counts.min(axis=0) - normalized_counts)
        ).sum(axis=0)
        match_lengths[nonempty_idx] = (
            lengths[nonempty_idx] / phrase_counts[best_idx, np.arange(len(best_idx))]
        )
    columns = [pa.array(predictions, pa.string()), scores, match_lengths]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "match_length"])
