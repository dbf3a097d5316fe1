"""Exact SentencePiece encoding for BPE models, using backtracking instead of merging.

A token sequence is the BPE encoding of its text if and only if every adjacent pair re-encodes to
the same two tokens (Berglund and van der Merwe, 2023). The encoder therefore scans left to right,
takes the longest token compatible with the previous one, and backtracks when there is none.
Positions where no token fits are never retried, which keeps the running time linear in the length
of the text.
"""

import os
import re
from functools import lru_cache
from itertools import groupby
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.arrays import to_list_array, flatten_list_array
from starledger.llm.piece_vocabulary import PieceVocabulary, read_vocabulary
from starledger.llm.pretokens import PretokenCache, read_tokenizer_file
from starledger.llm.tasks import per_worker, prepare_session, with_text_columns
from starledger.llm.words import to_binary_array, text_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"

_PAIR_CACHE_SIZE = 1 << 18


class BacktrackingEncoder:
    """Encodes one normalised text segment at a time."""

    def __init__(self, vocabulary: PieceVocabulary):
        if not vocabulary.is_ranked:
            raise ValueError("backtracking needs a merge-type model")
        self._pieces = vocabulary.pieces
        self._byte_ids = vocabulary.byte_ids
        self._scores = {
            text: vocabulary.scores[token] for token, text in self._pieces.items()
        }
        reachable = {
            text: t for t, text in self._pieces.items() if self._merge(text) == [text]
        }
        self._matcher = ahocorasick.Automaton()
        for text in reachable:
            # When a token matches, so does every token that is its prefix. List them longest first.
            prefixes = (text[:length] for length in range(len(text), 0, -1))
            candidates = [
                (reachable[prefix], len(prefix))
                for prefix in prefixes
                if prefix in reachable
            ]
            self._matcher.add_word(text, (len(text) - 1, candidates))
        self._matcher.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def _merge(self, text: str) -> list[str]:
        """Apply standard BPE to a short text: merge the top-scoring pair first, leftmost on ties."""
        symbols = list(text)
        while len(symbols) > 1:
            scores = [
                self._scores.get(a + b, -inf) for a, b in zip(symbols, symbols[1:])
            ]
            if (best_score := max(scores)) == -inf:
                break
            idx = scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        return symbols

    def _stay_apart(self, left: int, right: int) -> bool:
        pair = [self._pieces[left], self._pieces[right]]
        return self._merge("".join(pair)) == pair

    def _walk(self, candidates: list, position: int, end: int) -> list[int]:
        """Tokenise a span by backtracking. Every position must have a candidate token."""
        tokens, is_compatible = [], self._compatible
        start = position
        failed_bitset = bytearray((end - start >> 3) + 1)
        while position < end:
            for token, length in candidates[position]:
                bit = position + length - start
                if not failed_bitset[bit >> 3] >> (bit & 7) & 1 and (
                    not tokens or is_compatible(tokens[-1], token)
                ):
                    tokens.append(token)
                    position += length
                    break
            else:
                bit = position - start
                failed_bitset[bit >> 3] |= 1 << (bit & 7)
                position -= len(self._pieces[tokens.pop()])
        return tokens

    def encode(self, text: str) -> list[int]:
        """Encode a text as token ids. Out-of-vocabulary characters fall back to UTF-8 bytes."""
        candidates = [None] * (len(text) + 1)
        # Matches are ordered by end position, so the longest match at each start is written last.
        for end_idx, (end_offset, tokens) in self._matcher.iter(text):
            candidates[end_idx - end_offset] = tokens
        ids, start = [], 0
        while (end := candidates.index(None, start)) < len(text):
            ids += self._walk(candidates, start, end)
            ids += [self._byte_ids[byte] for byte in text[end].encode()]
            start = end + 1
        return ids + self._walk(candidates, start, end)


class PieceCodec:
    """Encodes and decodes whole Arrow columns."""

    def __init__(self, vocabulary: PieceVocabulary):
        encoder = BacktrackingEncoder(vocabulary)
        self._vocabulary = vocabulary
        self._memo = PretokenCache(
            lambda texts: pa.array(map(encoder.encode, texts), pa.list_(pa.int32()))
        )
        surfaces = vocabulary.surfaces
        # The second half of the lookup table omits the dummy prefix, for a text's first token.
        unprefixed_surfaces = [
            (
                surface.removeprefix(vocabulary.prefix.encode())
                if t in vocabulary.pieces
                else surface
            )
            for t, surface in enumerate(surfaces)
        ]
        self._surfaces = pa.array(surfaces + unprefixed_surfaces, pa.large_binary())
        self._is_visible = np.array([bool(surface) for surface in surfaces])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. A null text yields an empty list."""
        encoded, pretoken_bounds = self._memo(self._vocabulary.normalise(texts))
        ids, bounds = flatten_list_array(encoded)
        return to_list_array(ids, bounds[pretoken_bounds])

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode each list of token ids, replacing every invalid UTF-8 byte with U+FFFD."""
        ids, bounds = flatten_list_array(encoded)
        vocab_size = len(self._is_visible)
        if not np.all((ids >= 0) & (ids < vocab_size)):
            raise ValueError(f"ids must be from 0 to {vocab_size - 1}")
        visible_indices = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        first_visible = visible_indices[np.searchsorted(visible_indices, bounds[:-1])]
        ids = ids.copy()
        ids[first_visible[first_visible < bounds[1:]]] += vocab_size
        surfaces = self._surfaces.take(ids)
        if len(visible_indices) > len(ids):
            data, byte_bounds = text_bytes(surfaces)
            try:
                return to_binary_array(data, byte_bounds[bounds]).cast(pa.string())
            except pa.ArrowInvalid:
                pass
        return pa.array(
            map(
                _decode_with_byte_fallback, to_list_array(surfaces, bounds).to_pylist()
            ),
            pa.string(),
        )


def _decode_with_byte_fallback(surfaces: list[bytes]) -> str:
    """Decode surface forms that may include invalid UTF-8 or control tokens that end a byte run."""
    segments = (b"".join(run) for _, run in groupby(surfaces, bool))
    text = "".join(segment.decode(errors="surrogateescape") for segment in segments)
    return re.sub("[\udc80-\udcff]", "\ufffd", text)


@per_worker
def codec_for(model: bytes) -> PieceCodec:
    """Build a codec from the model file's bytes, cached per Python worker."""
    return PieceCodec(read_vocabulary(model))


def encode_pieces(
    documents: DataFrame,
    model: str | os.PathLike = DEFAULT_MODEL,
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add an ``ids`` column with each full text's token ids, without BOS or EOS tokens.

    With ``round_trip``, also add ``decoded``, the text decoded from those ids. A null or empty
    text yields an empty list. Rows, including duplicates, are encoded independently without a
    shuffle. Input columns are preserved unless an added column has the same name. The ``model``
    file only needs to exist on the driver.
    """
    content = read_tokenizer_file(model)

    def encode(texts: pa.Array) -> list[pa.Array]:
        codec = codec_for(content)
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)] if round_trip else [ids]

    fields = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return with_text_columns(documents, text_col, encode, fields, uses=codec_for)


def decode_pieces(
    df: DataFrame,
    model: str | os.PathLike = DEFAULT_MODEL,
    ids_col: Column | str = "ids",
) -> DataFrame:
    """Decode token ids into a ``decoded`` column. A null or empty list yields an empty string.

    A null or out-of-vocabulary id raises an error.
    """
    content = read_tokenizer_file(model)
    prepare_session(df.sparkSession)

    @F.arrow_udf("string")
    def decode(encoded: pa.Array) -> pa.Array:
        return codec_for(content).decode(encoded)

    return df.withColumn("decoded", decode(ids_col))
