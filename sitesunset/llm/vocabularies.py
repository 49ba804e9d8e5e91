"""Serializable wrappers for trained tokenizers, so executors do not need the tokenizer files."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from pathlib import Path

Encode = Callable[[Sequence[str]], list[list[int]]]

# UTF-8 lead bytes of whitespace characters in any script.
WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
_WORD_BOUNDARY = re.compile(b"[^ ] (?![%s])" % WHITESPACE_LEAD_BYTES)


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token, and a `load` function that creates the encoder in a task.

    The encoder expects texts that start with a space. It adds no special tokens, and treats their
    names as plain text. No token may span a word boundary, because words are encoded independently
    of their neighbours.
    """

    token_bytes: Sequence[bytes]
    load: Callable[[], Encode]

    def __post_init__(self):
        if spanning_token := next(
            filter(_WORD_BOUNDARY.search, self.token_bytes), None
        ):
            raise ValueError(f"the token {spanning_token!r} spans two words")

    def __len__(self) -> int:
        return len(self.token_bytes)

    def spell(self, ids: Sequence[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


def load_byte_level_bpe(path: str | Path) -> Vocabulary:
    """Load a byte-level BPE vocabulary from a `tokenizers` JSON file."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")

    def load_encoder() -> Encode:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        # Encode one text at a time: batch encoding would start a thread per core in every task.
        encode = partial(tokenizer.encode, add_special_tokens=False)
        return lambda texts: [encode(text).ids for text in texts]

    # Vocabulary entries keep printable bytes as is and map the rest, in order, to code points 256+.
    placeholders = count(256)
    is_printable = (chr(byte).isprintable() and byte != ord(" ") for byte in range(256))
    byte_decoder = {
        byte if printable else next(placeholders): byte
        for byte, printable in enumerate(is_printable)
    }
    token_to_id = json.loads(tokenizer_json)["model"]["vocab"]
    tokens = sorted(token_to_id, key=token_to_id.get)
    return Vocabulary(
        [token.translate(byte_decoder).encode("latin-1") for token in tokens],
        load_encoder,
    )


def load_sentence_piece_bpe(path: str | Path) -> Vocabulary:
    """Load a SentencePiece model that adds its own leading space (dummy prefix) to each text."""
    model_proto = Path(path).read_bytes()

    def create_processor():
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=model_proto)

    def load_encoder() -> Encode:
        encode = create_processor().encode
        return lambda texts: encode([text[1:] for text in texts], num_threads=1)

    def get_token_bytes(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id).replace("▁", " ")
        return (
            bytes.fromhex(piece[3:5]) if processor.is_byte(token_id) else piece.encode()
        )

    processor = create_processor()
    return Vocabulary(
        [get_token_bytes(token_id) for token_id in range(len(processor))], load_encoder
    )
