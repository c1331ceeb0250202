"""Public tokenizer vocabularies. Each file is read once on the driver and serialised with the tasks."""

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken

# Pre-tokenization pattern that byte-level BPE applies before merging.
_BYTE_BPE_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's ``pieces``, indexed by token id. Word-initial pieces start with a space.

    ``is_fallback`` marks byte-fallback tokens, which encode out-of-vocabulary characters as raw bytes.
    ``encoder()`` builds a function that encodes one word as token ids.
    """

    pieces: list[bytes]
    is_fallback: np.ndarray
    encoder: Callable[[], Callable[[bytes], list[int]]]


def load_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Load a SentencePiece ``.model`` or a ``.tiktoken`` rank file from ``directory`` (default ``$TOKENIZER_DIR``)."""
    path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), filename)
    loaders = {".model": _load_sentencepiece, ".tiktoken": _load_tiktoken}
    if path.suffix not in loaders:
        raise ValueError(f"{filename} is neither a .model nor a .tiktoken file")
    return loaders[path.suffix](path.read_bytes())


def _load_sentencepiece(content: bytes) -> Vocabulary:
    def build_encoder() -> Callable[[bytes], list[int]]:
        return sentencepiece.SentencePieceProcessor(model_proto=content).encode

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    ids = range(model.vocab_size())
    is_text = [
        not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
        for i in ids
    ]
    pieces = [
        model.id_to_piece(i).replace("▁", " ").encode() if is_text[i] else b""
        for i in ids
    ]
    return Vocabulary(pieces, np.array([model.is_byte(i) for i in ids]), build_encoder)


def _load_tiktoken(content: bytes) -> Vocabulary:
    ranks = {
        base64.b64decode(piece): int(rank)
        for piece, rank in map(bytes.split, content.splitlines())
    }

    def build_encoder() -> Callable[[bytes], list[int]]:
        encoding = tiktoken.Encoding(
            "ranks", pat_str=_BYTE_BPE_SPLIT, mergeable_ranks=ranks, special_tokens={}
        )
        return lambda word: encoding.encode_ordinary(
            " " + word.decode(errors="replace")
        )

    pieces_by_rank = {rank: piece for piece, rank in ranks.items()}
    pieces = [pieces_by_rank.get(rank, b"") for rank in range(max(pieces_by_rank) + 1)]
    is_partial_utf8 = [
        piece.decode(errors="ignore").encode() != piece for piece in pieces
    ]
    return Vocabulary(pieces, np.array(is_partial_utf8), build_encoder)
