"""Count WordPiece tokens in linear time, without materializing the tokens.

Greedy WordPiece tokenisation takes the longest vocabulary match at each position. This automaton
(based on Song et al., "Fast WordPiece Tokenization", 2021) never backtracks: when the vocabulary
trie has no edge for a character, a *failure link* leads to the state for the suffix left after
popping the longest matching tokens. The number of popped tokens is precomputed.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache, partial
from pathlib import Path

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, grouping_id
from sentencepiece import SentencePieceProcessor

from cellarbook.llm.batches import map_text_features

# WordPiece prefixes tokens that continue a word; SentencePiece prefixes tokens that start one.
CONTINUATION_PREFIX = "##"
_WORD_START_PREFIX = "▁"

# WordPiece models treat Unicode punctuation and all ASCII symbols as separate words.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(rf"[{_PUNCTUATION}]|[^\p{{White_Space}}{_PUNCTUATION}]+")

_CHUNK_CACHE_SIZE = 1 << 18
_WORD_START, _WITHIN_WORD = 0, 1


def read_word_pieces(path: str) -> list[str]:
    """Read a vocabulary from a file with one token per line, or from a SentencePiece ``.model``."""
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(len(model))
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    start_pieces = {
        piece[1:] for piece in pieces if piece.startswith(_WORD_START_PREFIX)
    }
    continuations = {
        piece for piece in pieces if not piece.startswith(_WORD_START_PREFIX)
    }
    # SentencePiece can start a word with any single-character piece, after a bare word-start prefix.
    start_pieces |= {piece for piece in continuations if len(piece) == 1}
    return sorted(start_pieces - {""}) + sorted(
        CONTINUATION_PREFIX + piece for piece in continuations
    )


class WordPieceCounter:
    """Longest-match automaton for a vocabulary. States are integers, two of which are trie roots."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_states = {self._insert(token) for token in vocabulary}
        self._failure: list[int | None] = [None] * len(self._edges)
        self._popped = [0] * len(self._edges)

        queue = deque([_WORD_START, _WITHIN_WORD])
        while queue:
            parent = queue.popleft()
            for character, state in self._edges[parent].items():
                if state in terminal_states:
                    self._failure[state], self._popped[state] = _WITHIN_WORD, 1
                else:
                    self._inherit_failure(state, parent, character)
                queue.append(state)

    def count_word(self, word: str) -> int:
        """Count the tokens in a non-empty word. An untokenisable word counts as one unknown token."""
        edges = self._edges
        failure = self._failure
        popped = self._popped
        state, n_tokens = _WORD_START, 0
        for character in word:
            while (next_state := edges[state].get(character)) is None:
                n_tokens = n_tokens + popped[state]
                state = failure[state]
                if state is None:
                    return 1
            state = next_state
        while state != _WITHIN_WORD:
            n_tokens = n_tokens + popped[state]
            state = failure[state]
            if state is None:
                return 1
        return n_tokens

    def count_text(self, text: str) -> int:
        return sum(
            map(
                self.count_word,
                [text] if text.isalpha() else _WORD_PATTERN.findall(text),
            )
        )

    def _insert(self, token: str) -> int:
        state = _WITHIN_WORD if token.startswith(CONTINUATION_PREFIX) else _WORD_START
        for character in token.removeprefix(CONTINUATION_PREFIX):
            state = self._edges[state].setdefault(character, len(self._edges))
            if state == len(self._edges):
                self._edges.append({})
        return state

    def _inherit_failure(self, state: int, parent: int, character: str) -> None:
        """Set the failure link by following the parent's links until ``character`` has an edge."""
        fallback = self._failure[parent]
        popped = self._popped[parent]
        while fallback is not None and character not in self._edges[fallback]:
            fallback, popped = self._failure[fallback], popped + self._popped[fallback]
        if fallback is not None:
            self._failure[state], self._popped[state] = (
                self._edges[fallback][character],
                popped,
            )


def count_tokens(
    docs_df: DataFrame, vocabulary: Sequence[str], carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``carry`` columns and ``n_tokens`` per row, without deduplicating or shuffling.

    Text is split on whitespace and each punctuation mark is a separate word. There is no maximum
    word length, and an untokenisable word counts as one token. Null or blank text has zero tokens.
    """
    vocab_broadcast = docs_df.sparkSession.sparkContext.broadcast("\n".join(vocabulary))
    return map_text_features(
        docs_df, partial(_count_batch_tokens, vocab_broadcast), "n_tokens bigint", carry
    )


def summarize_token_counts(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Roll up document and token counts by ``group_cols``; ``level`` counts the rolled-up columns."""
    return counts_df.rollup(*group_cols).agg(
        bit_count(grouping_id()).alias("level"),
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
    )


@lru_cache(maxsize=1)
def _get_cached_counter(vocab_text: str) -> Callable[[str], int]:
    """Build the automaton once per worker and wrap it in an LRU cache of per-word token counts."""
    return lru_cache(_CHUNK_CACHE_SIZE)(
        WordPieceCounter(vocab_text.split("\n")).count_text
    )


def _count_batch_tokens(
    vocab_broadcast: Broadcast[str], texts: pa.Array
) -> list[pa.Array]:
    count = _get_cached_counter(vocab_broadcast.value)
    return [
        pa.array(
            [sum(map(count, text.split(" "))) for text in texts.to_pylist()], pa.int64()
        )
    ]
