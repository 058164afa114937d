"""A common interface for pretrained tokenizers that maps each token to the bytes it represents.

Tokenizer files are read on the driver and serialized with the job.
"""

import itertools
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from loadline.llm.arrays import join_lists

# An encoder stops caching new words once its cached words take up this many bytes.
_CACHE_BYTES = 2**23


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer: ``encode`` maps space-prefixed texts to ids, and ``spellings`` maps ids to bytes."""

    spellings: pa.BinaryArray
    encode: Callable[[list[str]], list[list[int]]]

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.spellings))

    def keeps_words_apart(self) -> bool:
        """Return True if no token crosses the boundary between a word and the following space."""
        return not pc.any(pc.match_substring_regex(self.spellings, r"[!-~] ")).as_py()


def load(path: str, base_dir: str | None = None) -> Vocabulary:
    """Load a byte-level ``.json`` tokenizer or a SentencePiece model, with special tokens disabled.

    Relative paths resolve against ``base_dir``, by default the TOKENIZER_DIR environment variable.
    """
    file = Path(base_dir or os.environ.get("TOKENIZER_DIR", ""), path)
    return (
        _load_byte_level_vocabulary(file)
        if file.suffix == ".json"
        else _load_sentencepiece_vocabulary(file)
    )


def _load_byte_level_vocabulary(file: Path) -> Vocabulary:
    tokenizer = tokenizers.Tokenizer.from_file(str(file))
    # Printable Latin-1 bytes map to themselves, and the rest to code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(
        enumerate(sorted(set(range(0x100)).difference(printable)), 0x100)
    )
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))

    def encode(texts: list[str]) -> list[list[int]]:
        tokenizer.encode_special_tokens = True
        return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    return Vocabulary(
        pa.array([token.translate(byte_decoder).encode("latin-1") for token in tokens]),
        encode,
    )


def _load_sentencepiece_vocabulary(file: Path) -> Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_proto=file.read_bytes())

    def piece_to_bytes(piece: str) -> bytes:
        byte_match = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return (
            bytes.fromhex(byte_match[1])
            if byte_match
            else piece.replace("▁", " ").encode()
        )

    def encode(texts: list[str]) -> list[list[int]]:
        # Strip the leading space because SentencePiece adds its own.
        return model.encode([text[1:] for text in texts], num_threads=1)

    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return Vocabulary(pa.array(list(map(piece_to_bytes, pieces))), encode)


class JointEncoder:
    """Prefixes texts with a space and encodes them with several vocabularies, caching by word."""

    def __init__(self, vocabularies: Sequence[Vocabulary]) -> None:
        self.vocabularies = vocabularies
        self.by_word = all(
            vocabulary.keeps_words_apart() for vocabulary in vocabularies
        )
        self.known = self._encoded(pa.array([], pa.string()))

    def encode(self, texts: pa.StringArray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Encode non-null texts, returning flattened ids and per-text counts for each vocabulary.

        A text has no ids if it is empty or if any vocabulary cannot encode it losslessly.
        """
        words, text_indices = self._words(texts)
        dict_encoded = pa.concat_arrays([self.known["word"], words]).dictionary_encode()
        cache_indices = dict_encoded.indices[len(self.known) :].to_numpy()
        cache = pa.concat_batches(
            [self.known, self._encoded(dict_encoded.dictionary[len(self.known) :])]
        )
        if cache["word"].nbytes <= _CACHE_BYTES:
            self.known = cache

        is_valid = pc.binary_length(texts).to_numpy() > 0
        is_valid[
            text_indices[
                ~cache["spelled"].to_numpy(zero_copy_only=False)[cache_indices]
            ]
        ] = False
        cache_indices, text_indices = (
            cache_indices[is_valid[text_indices]],
            text_indices[is_valid[text_indices]],
        )
        word_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        id_lists = (
            cache[str(i)].take(cache_indices) for i in range(len(self.vocabularies))
        )
        return [
            (ids.values.to_numpy(), np.diff(ids.offsets.to_numpy()[word_offsets]))
            for ids in id_lists
        ]

    def _words(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Split texts before each space that follows a word; return the pieces and their text indices."""
        prefixed = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        ends = np.cumsum(pc.binary_length(prefixed).to_numpy())
        data = np.frombuffer(prefixed.buffers()[2], np.uint8, ends[-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.by_word:
            space_offsets = np.flatnonzero(data == ord(" "))
            # Whitespace is never visible ASCII and never has a UTF-8 lead byte of C3-DF or E4 and above.
            prev1, prev2, prev3 = (
                data.take(space_offsets - lag, mode="clip") for lag in (1, 2, 3)
            )
            is_boundary[space_offsets] = (
                ((0x20 < prev1) & (prev1 < 0x7F)) | (prev2 >= 0xC3) | (prev3 >= 0xE4)
            )
            is_boundary[ends - 1] = False
        is_boundary[0] = is_boundary[ends] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), prefixed.buffers()[2]
        )
        return words, np.arange(len(ends)).repeat(
            np.diff(np.searchsorted(offsets, ends), prepend=0)
        )

    def _encoded(self, words: pa.StringArray) -> pa.RecordBatch:
        columns = {"word": words, "spelled": np.ones(len(words), bool)}
        texts = words.to_pylist()
        for index, vocabulary in enumerate(self.vocabularies):
            id_lists = vocabulary.encode(texts) if texts else []
            counts = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
            ids = np.fromiter(
                itertools.chain.from_iterable(id_lists), vocabulary.id_type
            )
            decoded = pc.binary_join(
                join_lists(vocabulary.spellings.take(ids), counts), b""
            )
            columns["spelled"] &= np.asarray(pc.equal(decoded, words.cast(pa.binary())))
            columns[str(index)] = join_lists(ids, counts)
        return pa.record_batch(columns)
