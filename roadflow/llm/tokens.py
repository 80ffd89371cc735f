"""Batch tokenization with a ``tokenizers`` file, several times faster than encoding each text.

A byte-level BPE never merges across a word's leading space. Each batch is therefore split at those
spaces, and each distinct piece is encoded once by ``tiktoken`` using the file's merges. Other
tokenizer types fall back to ``tokenizers``. Both paths produce the same token ids.
"""

import json
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

# The byte-level BPE pre-tokenization regex, and the bytes that map to their own code points.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Leading UTF-8 bytes of all Unicode whitespace characters.
_WHITE_SPACE_STARTS = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file, parsed once so that tasks can build an ``encoder`` quickly."""

    n_ids: int
    definition: str | None = None
    ranks: dict[bytes, int] | None = None
    special: dict[str, int] | None = None

    @staticmethod
    def parse(definition: str) -> "Vocabulary":
        n_ids = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        config = json.loads(definition)
        if not _is_plain_byte_bpe(config):
            return Vocabulary(n_ids, definition)
        non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        unicode_to_byte = {256 + i: byte for i, byte in enumerate(non_printable)}
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in special
        }
        return Vocabulary(n_ids, ranks=ranks, special=special)

    def encoder(self):
        """Return a function that encodes an Arrow array of non-null texts as token id lists."""
        if self.ranks:
            return _PieceEncoder(self)
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: pa.array(
            (
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ),
            pa.large_list(pa.uint32()),
        )


class _PieceEncoder:
    def __init__(self, vocabulary: Vocabulary):
        ranks = vocabulary.ranks
        special = vocabulary.special
        self._encoding = tiktoken.Encoding(
            "file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
        )
        self._token_bytes = np.zeros(vocabulary.n_ids, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        self._token_bytes[list(special.values())] = [
            len(token.encode()) for token in special
        ]
        self._opens_word = np.ones(256, bool)
        self._opens_word[_WHITE_SPACE_STARTS] = False

    def __call__(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
            : len(texts) + 1
        ]
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == 0x20) & self._opens_word.take(data[1:])
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            texts.type, len(boundaries) - 1, buffers
        ).dictionary_encode()

        first_pieces = np.searchsorted(boundaries, offsets)
        leading_indices = pieces.indices.to_numpy()[
            first_pieces[first_pieces < len(pieces)]
        ]
        ids = self._encode_distinct(pieces.dictionary, leading_indices).take(
            pieces.indices
        )
        return pa.LargeListArray.from_arrays(ids.offsets.take(first_pieces), ids.values)

    def _encode_distinct(
        self, pieces: pa.Array, leading_indices: np.ndarray
    ) -> pa.Array:
        """Return the token ids of each distinct piece.

        Interior pieces keep their ids when concatenated, so they are encoded in one call. Pieces
        that start a text are encoded individually.
        """
        is_leading = np.zeros(len(pieces), bool)
        is_leading[leading_indices] = True
        order = np.argsort(is_leading, kind="stable")
        pieces, n_interior = pieces.take(order), len(pieces) - is_leading.sum()
        offsets = np.frombuffer(pieces.buffers()[1], np.int64)[: len(pieces) + 1]
        joined = pieces.buffers()[2][: offsets[n_interior]].to_pybytes().decode()

        encode = self._encoding.encode_to_numpy
        texts = chain([joined], pieces[n_interior:].to_pylist())
        ids = np.concatenate([encode(text, allowed_special="all") for text in texts])
        token_offsets = np.append(0, np.cumsum(self._token_bytes[ids]))
        ids_by_piece = pa.LargeListArray.from_arrays(
            np.searchsorted(token_offsets, offsets), ids
        )
        return ids_by_piece.take(np.argsort(order, kind="stable"))


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check for a byte-level BPE that splits only on ``SPLIT_PATTERN``, with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    match_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            " " in t["content"] or any(map(t.get, match_flags))
            for t in config["added_tokens"]
        )
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merge_ids == sorted(set(merge_ids))
