"""Load subword vocabularies from existing tokenizer files."""

import base64
import json
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

CONTINUATION_PREFIX = b"##"
SENTENCEPIECE_SPACE = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """Word-initial and continuation pieces, encoded as UTF-8.

    An empty initial piece represents a standalone word boundary marker, which counts as one token.
    """

    initial: frozenset[bytes]
    continuing: frozenset[bytes]


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a WordPiece list (.txt), a WordPiece or byte-level tokenizer (.json), a rank file
    (.tiktoken) or a SentencePiece model (.model).
    """
    path = Path(path)
    if path.suffix == ".txt":
        return from_word_pieces(path.read_bytes().split())
    if path.suffix == ".json":
        return _from_tokenizer(path)
    if path.suffix == ".tiktoken":
        return from_spaced_pieces(map(base64.b64decode, path.read_bytes().split()[::2]))
    if path.suffix == ".model":
        return from_spaced_pieces(_read_sentencepiece_model(path))
    raise ValueError(f"{path} is not a .txt, .json, .tiktoken or .model vocabulary")


def from_word_pieces(
    pieces: Iterable[bytes], prefix: bytes = CONTINUATION_PREFIX
) -> Vocabulary:
    """Build a vocabulary from pieces where ``prefix`` marks a word continuation."""
    prefixed, unprefixed = _split_by_prefix(pieces, prefix)
    return Vocabulary(initial=unprefixed, continuing=prefixed - {b""})


def from_spaced_pieces(pieces: Iterable[bytes]) -> Vocabulary:
    """Build a vocabulary from pieces where a leading space marks the start of a word."""
    prefixed, unprefixed = _split_by_prefix(pieces, b" ")
    return Vocabulary(initial=prefixed, continuing=unprefixed)


def _split_by_prefix(
    pieces: Iterable[bytes], prefix: bytes
) -> tuple[frozenset, frozenset]:
    pieces = frozenset(pieces) - {b""}
    prefixed = {piece for piece in pieces if piece.startswith(prefix)}
    return (
        frozenset(piece.removeprefix(prefix) for piece in prefixed),
        pieces - prefixed,
    )


def _from_tokenizer(path: Path) -> Vocabulary:
    """Load a tokenizer's vocabulary, excluding special tokens. Its normaliser is not applied."""
    tokenizer = json.loads(path.read_bytes())
    model, decoder = (tokenizer.get(section) or {} for section in ("model", "decoder"))
    is_word_piece = "max_input_chars_per_word" in model
    is_byte_level = decoder.get("type") == "ByteLevel" and not model.get(
        "end_of_word_suffix"
    )
    if not (is_word_piece or is_byte_level):
        raise ValueError(
            f"{path} is not a tokenizer whose pieces tell where words start"
        )
    special_tokens = {
        token["content"] for token in tokenizer["added_tokens"] if token["special"]
    }
    pieces = model["vocab"].keys() - special_tokens
    if is_word_piece:
        prefix = model["continuing_subword_prefix"].encode()
        return from_word_pieces(map(str.encode, pieces), prefix)
    # Byte-level tokenizers remap bytes with no visible Latin-1 character to U+0100 and above.
    remapped_bytes = (
        code for code in range(256) if not chr(code).isprintable() or chr(code) == " "
    )
    byte_decoder = dict(enumerate(remapped_bytes, 0x100))
    return from_spaced_pieces(
        piece.translate(byte_decoder).encode("latin-1") for piece in pieces
    )


def _read_sentencepiece_model(path: Path) -> Iterable[bytes]:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=str(path))
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            yield bytes([int(piece.strip("<>"), 16)])
        elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
            yield piece.replace(SENTENCEPIECE_SPACE, " ").encode()
