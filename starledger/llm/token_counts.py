"""Token counting for unigram models without materializing the tokens.

The best segmentation of a prefix does not depend on what follows, so distinct pre-tokens are stored
in a trie whose nodes hold the Viterbi forward score and token count of their prefix. For a new
pre-token, only the characters after its longest cached prefix are scored, and the token count is
read from its terminal node.
"""

import os
from array import array
from collections import deque
from collections.abc import Sequence
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starledger.llm.arrays import row_sums
from starledger.llm.piece_encoding import DEFAULT_MODEL
from starledger.llm.piece_vocabulary import PieceVocabulary, read_vocabulary
from starledger.llm.pretokens import PretokenCache, read_tokenizer_file
from starledger.llm.tasks import per_worker, with_text_columns

# SentencePiece scores an out-of-vocabulary character this far below the rarest piece.
_UNKNOWN_PENALTY = 10.0
_CODE_POINT_BITS = 21
# Longer prefixes are rarely shared, so their nodes are not cached.
_MAX_DEPTH = 64


def unigram_scores(vocabulary: PieceVocabulary) -> dict[str, float]:
    """Return the log-probability of each piece.

    Unigram models provide these directly. BPE models only rank their pieces, so the ranks are
    converted with Zipf's law; token counts are then a close estimate of the model's actual counts.
    """
    pieces = vocabulary.pieces
    scores = vocabulary.scores
    if not vocabulary.is_ranked:
        return {piece: scores[token_id] for token_id, piece in pieces.items()}
    ranked_ids = sorted(pieces, key=lambda token_id: (-scores[token_id], token_id))
    total = sum(1 / rank for rank in range(1, len(ranked_ids) + 1))
    return {
        pieces[token_id]: -log(rank * total)
        for rank, token_id in enumerate(ranked_ids, 1)
    }


class ForwardTrie:
    """Trie that caches forward scores across pre-tokens with a common prefix.

    Ties between segmentations are broken in favour of the longer last piece. An out-of-vocabulary
    character counts as one token per UTF-8 byte. The trie is reset once it exceeds ``max_nodes``.
    Long pre-tokens are scored in full, but only their first ``_MAX_DEPTH`` characters are cached.
    """

    def __init__(self, scores: dict[str, float], max_nodes: int = 400_000):
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._max_nodes = max_nodes
        self._longest_piece = max(map(len, scores), default=1)
        # Map each piece prefix to itself and the pieces that are suffixes of it, longest first.
        prefixes = {
            piece[:end] for piece in scores for end in range(len(piece) + 1)
        } | {""}
        self._states = {}
        for prefix in prefixes:
            suffixes = (prefix[start:] for start in range(len(prefix)))
            self._states[prefix] = prefix, [
                (-len(s), scores[s]) for s in suffixes if s in scores
            ]
        self._clear()

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._counts = array("d", [0.0]), array("q", [0])
        # For each node, its longest suffix that is also a prefix of some piece.
        self._tails = [""]

    def __len__(self) -> int:
        return len(self._tails)

    def _add_node(self, path: Sequence[int], char: str) -> int:
        """Run one Viterbi step to extend ``path`` by ``char`` and return the new node's index."""
        scores = self._scores
        counts = self._counts
        states = self._states
        suffix = self._tails[path[-1]] + char
        while suffix not in states:
            suffix = suffix[1:]
        suffix, candidates = states[suffix]
        best_score, count = float("-inf"), 0
        for offset, piece_score in candidates:
            if (score := scores[path[offset]] + piece_score) > best_score:
                best_score = score
                count = counts[path[offset]] + 1
        if not candidates or candidates[-1][0] != -1:
            if (score := scores[path[-1]] + self._unknown_score) > best_score:
                best_score = score
                count = counts[path[-1]] + len(char.encode())
        scores.append(best_score)
        counts.append(count)
        self._tails.append(suffix)
        return len(counts) - 1

    def _run_on(self, path: Sequence[int], suffix: str) -> tuple[int, float]:
        """Return the count and score of ``path`` extended by ``suffix``, using temporary nodes."""
        n_nodes = len(self)
        recent_nodes = deque(path, self._longest_piece)
        for char in suffix:
            recent_nodes.append(self._add_node(recent_nodes, char))
        result = self._counts[-1], self._scores[-1]
        del self._scores[n_nodes:], self._counts[n_nodes:], self._tails[n_nodes:]
        return result

    def insert(self, pretoken: str) -> tuple[int, float]:
        """Insert a pre-token and return its best segmentation's token count and log-probability."""
        if len(self._tails) > self._max_nodes:
            self._clear()
        children, node, path = self._children, 0, [0]
        for char in pretoken[:_MAX_DEPTH]:
            edge_key = node << _CODE_POINT_BITS | ord(char)
            if (node := children.get(edge_key)) is None:
                node = children[edge_key] = self._add_node(path, char)
            path.append(node)
        if len(pretoken) > _MAX_DEPTH:
            return self._run_on(path, pretoken[_MAX_DEPTH:])
        return self._counts[node], self._scores[node]


class TokenCounter:
    """Token counter for Arrow text columns."""

    def __init__(self, vocabulary: PieceVocabulary):
        trie = ForwardTrie(unigram_scores(vocabulary))
        dtype = pa.struct({"count": pa.int64(), "score": pa.float64()})
        self._vocabulary = vocabulary
        self._terminals = PretokenCache(
            lambda texts: pa.array(map(trie.insert, texts), dtype)
        )

    def count(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token count and log-probability of each text."""
        pretoken_stats, bounds = self._terminals(self._vocabulary.normalise(texts))
        return [
            row_sums(values.to_numpy(), bounds) for values in pretoken_stats.flatten()
        ]


@per_worker
def counter_for(model: bytes) -> TokenCounter:
    """Return the token counter for a serialized model, cached per Python worker."""
    return TokenCounter(read_vocabulary(model))


def count_tokens(
    documents: DataFrame,
    model: str | os.PathLike = DEFAULT_MODEL,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_tokens`` and ``log_probability`` for the most likely segmentation of each text.

    ``model`` is a SentencePiece file; see :func:`unigram_scores` for how it is interpreted. No
    shuffle is required. Null or empty text yields 0 for both columns. Rows are counted
    independently, including duplicates. Existing columns with these names are replaced, and all
    others are preserved.
    """
    model_bytes = read_tokenizer_file(model)
    return with_text_columns(
        documents,
        text_col,
        lambda texts: counter_for(model_bytes).count(texts),
        "n_tokens long, log_probability double",
        uses=counter_for,
    )
