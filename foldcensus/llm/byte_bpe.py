"""Byte-level BPE in linear time.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: applying the merge rules to the pair's bytes alone yields the same two tokens. So
instead of merging, the encoder takes the longest match at each position and backtracks to shorter
ones on a mismatch. Each prefix has only one compatible encoding, so no position is reached twice.
"""

import base64
from array import array
from collections.abc import Callable, Hashable, Mapping
from functools import cached_property
from itertools import pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldcensus import filesystem
from foldcensus.llm.batches import make_arrow_udf
from foldcensus.llm.ragged import binary_array, flatten_bytes, lengths_to_offsets
from foldcensus.tasks import broadcast

# Pre-tokenization regex of the public 50k byte-level vocabularies; splits text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Start-of-piece sentinel. The token after it must be reachable by merging its own bytes.
_START = -1
_MAX_CACHE_ENTRIES = 170_000
_MAX_CACHE_KEY_LENGTH = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with a base64-encoded token and its rank on each line."""
    folder, _, file_name = filesystem.join(path).rpartition("/")
    fields = filesystem.Folder(folder).read(file_name).split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``token_ids`` by encoding each match of ``pattern`` separately, without special tokens.

    Rows are encoded independently, regardless of their ids. Null or empty text yields no tokens.
    Merges of equal rank are applied left to right. Empty input returns an empty DataFrame.
    """
    encode_udf = make_arrow_udf(
        _make_encode_fn(docs.sparkSession, ranks, pattern), "ARRAY<INT>"
    )
    return docs.withColumn("token_ids", encode_udf("text"))


def decode(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Nulls and unknown ids yield no bytes."""
    decode_udf = make_arrow_udf(_make_decode_fn(df.sparkSession, ranks), "BINARY")
    return df.withColumn("decoded", decode_udf(col("token_ids").cast("array<int>")))


def encode_and_decode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Run :func:`encode` then :func:`decode` with one Python worker per task instead of two."""
    spark = docs.sparkSession
    output_cols = ["token_ids", "decoded"]
    encode_fn = _make_encode_fn(spark, ranks, pattern)
    decode_fn = _make_decode_fn(spark, ranks)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids = encode_fn(texts)
        return pa.StructArray.from_arrays([ids, decode_fn(ids)], output_cols)

    round_trip_udf = make_arrow_udf(
        round_trip_batch, "token_ids ARRAY<INT>, decoded BINARY"
    )
    df = docs.withColumn("token_ids", round_trip_udf("text"))
    return df.withColumns({name: col("token_ids")[name] for name in output_cols})


def _make_encode_fn(
    spark: SparkSession, ranks: Mapping[bytes, int], pattern: str
) -> Callable:
    encoder = broadcast(spark, Encoder(ranks, pattern))

    def encode_batch(texts: pa.Array) -> pa.Array:
        packed = [encoder.value.packed_ids(text or "") for text in texts.to_pylist()]
        data, offsets = flatten_bytes(pa.array(packed, pa.large_binary()))
        return pa.ListArray.from_arrays(
            pa.array(offsets // 4, pa.int32()), data.view("i4")
        )

    return encode_batch


def _make_decode_fn(spark: SparkSession, ranks: Mapping[bytes, int]) -> Callable:
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    unknown_id = max(tokens_by_rank) + 1
    tokens = pa.array(
        [tokens_by_rank.get(rank, b"") for rank in range(unknown_id + 1)], pa.binary()
    )
    tokens = broadcast(spark, tokens)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = (
            id_lists.flatten()
            .fill_null(unknown_id)
            .to_numpy()
            .view("u4")
            .clip(max=unknown_id)
        )
        data, offsets = flatten_bytes(tokens.value.take(ids))
        return binary_array(
            data, offsets[lengths_to_offsets(id_lists.value_lengths().fill_null(0))]
        )

    return decode_batch


class Encoder:
    """BPE encoder for individual texts.

    Bytes are stored as Latin-1 characters so that the Aho-Corasick automaton can match them. The
    automaton and caches are built lazily, once per worker process.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._pattern = regex.compile(pattern)

    def packed_ids(self, text: str) -> bytes:
        """Return the token ids of ``text`` packed as 32-bit integers."""
        pieces = self._pattern.findall(text, concurrent=False)
        return b"".join(map(self._pieces.__getitem__, pieces))

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton mapping each token to (length, id, match for its longest proper prefix)."""
        automaton = ahocorasick.Automaton()
        matches = {"": None}
        for token in sorted(self._ranks, key=len):
            prefix = next(
                token[:n] for n in reversed(range(len(token))) if token[:n] in matches
            )
            matches[token] = len(token), self._ranks[token], matches[prefix]
            automaton.add_word(token, matches[token])
        automaton.make_automaton()
        return automaton

    @cached_property
    def _pieces(self) -> "_Memo":
        return _Memo(self._encode_piece)

    @cached_property
    def _compatible(self) -> "_Memo":
        return _Memo(self._stay_apart)

    def _encode_piece(self, piece: str) -> bytes:
        piece = piece.encode().decode("latin-1")
        ids = [self._ranks[piece]] if piece in self._ranks else self._backtrack(piece)
        return array("i", ids).tobytes()

    def _backtrack(self, piece: str) -> list[int]:
        compatible, end = self._compatible, len(piece)
        candidates = [None] * end
        for match_end, match in self._automaton.iter(piece):
            candidates[match_end + 1 - match[0]] = match
        ids, position = [_START], 0
        while position < end:
            if candidates[position] is None:
                position -= len(self._tokens[ids.pop()])
                continue
            length, token_id, candidates[position] = candidates[position]
            if compatible[ids[-1], token_id]:
                ids.append(token_id)
                position += length
        return ids[1:]

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Check whether applying the merge rules to a pair's bytes yields the same tokens.

        The cost is bounded by the maximum token length in the vocabulary.
        """
        get_rank, no_merge = self._ranks.get, float("inf")
        tokens = [self._tokens[token_id] for token_id in pair if token_id != _START]
        parts = list("".join(tokens))
        merge_ranks = [
            get_rank(left + right, no_merge) for left, right in pairwise(parts)
        ]
        while merge_ranks and (min_rank := min(merge_ranks)) != no_merge:
            merge_index = merge_ranks.index(min_rank)
            parts[merge_index] += parts.pop(merge_index + 1)
            del merge_ranks[merge_index]
            for i in (merge_index - 1, merge_index):
                if 0 <= i < len(merge_ranks):
                    merge_ranks[i] = get_rank(parts[i] + parts[i + 1], no_merge)
        return parts == tokens


class _Memo(dict):
    """Bounded two-generation cache of a function's results. Only short keys are cached.

    When the cache is full, its entries replace the old generation and are promoted back on access.
    """

    def __init__(self, func: Callable):
        self._function, self._set_aside = func, {}

    def __missing__(self, key: Hashable) -> object:
        value = self._set_aside.get(key)
        if value is None:
            value = self._function(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self._set_aside = self.copy()
            self.clear()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value
