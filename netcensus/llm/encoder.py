"""Tokenize Arrow string arrays with a `tokenizers` or SentencePiece vocabulary.

Texts are split at safe boundaries: before whitespace that follows a non-whitespace character and
before punctuation that follows a letter, provided no vocabulary token spans such a boundary.
Encoding the segments then gives the same token ids as encoding the whole text. This keeps the
tokenizer's inputs short and lets repeated segments, which are the majority, be encoded only once.
"""

from __future__ import annotations

import os
import re
from itertools import product
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from netcensus.llm.batches import sizes_to_offsets, slice_by_bytes, get_utf8_buffers

TOKEN_DTYPE = np.dtype("<u4")

# Each batch scans the entire segment cache, so batches should not be much smaller than this.
BATCH_BYTES = 8 * 2**20

_BYTES_PER_CALL = 2**12
_MEMORY_BYTES = 48 * 2**20
_SEGMENT_CACHE_SCHEMA = pa.schema(
    {"segment": pa.string(), "ids": pa.list_(pa.uint32())}
)

_SPACES, _MARKS = " \n", ".,:;!?"

# Lookup tables indexed by the byte before a separator. Whitespace can be split off after any byte
# that cannot end a whitespace character, and punctuation only after an ASCII letter.
_WHITESPACE_LAST_BYTES = [
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
]
_CAN_SPLIT_BEFORE_SPACE = ~np.isin(np.arange(256), _WHITESPACE_LAST_BYTES)
_CAN_SPLIT_BEFORE_MARK = np.isin(np.arange(256), list(ascii_letters.encode()))

# Splitting is enabled only if it leaves the token ids of this text unchanged.
_PROBE_TEXT = " It's  a\ttest,\n\nof 12 345 cuts. \n Ünï \u0301 中文\u00a0 x\r\n<s> <|endoftext|> end \n"


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


class Encoder:
    """A tokenizer wrapper that does not add special tokens, truncate or pad.

    Special token strings within a text get the underlying library's default handling. A span with
    no safe boundary is encoded as a single segment, regardless of its length.

    Attributes:
        separators: Characters before which texts are split.
        lead: Dummy prefix for mid-text segments, used if the tokenizer would otherwise treat them
            as the start of a text.
    """

    def __init__(
        self, kind: str, content: bytes, separators: str = "", lead: str = ""
    ) -> None:
        self._source = kind, content
        self.separators, self.lead = separators, lead
        if kind == ".json":
            self._library = tokenizers.Tokenizer.from_buffer(content)
            self._library.no_truncation()
            self._library.no_padding()
        elif kind == ".model":
            self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        else:
            raise ValueError(
                f"a vocabulary must be a .json or a .model file, not {kind!r}"
            )
        self._known = _SEGMENT_CACHE_SCHEMA.empty_table()

    def __reduce__(self) -> tuple:
        return _get_worker_encoder, (*self._source, self.separators, self.lead)

    @classmethod
    def load(cls, path: str) -> Encoder:
        """Load a vocabulary file and detect which `separators` are safe to split on."""
        encoder = cls(Path(path).suffix, Path(path).read_bytes())
        vocab_text = "\t".join(encoder._spellings())
        safe_spaces = "".join(
            space for space in _SPACES if not re.search(rf"\S{space}", vocab_text)
        )
        safe_marks = "".join(
            mark for mark in _MARKS if not re.search(f"[A-Za-z][{mark}]", vocab_text)
        )
        probe = pa.array([_PROBE_TEXT])
        for separators, lead in product(
            (safe_spaces + safe_marks, safe_spaces), ("", "a")
        ):
            candidate = cls(*encoder._source, separators, lead)
            if candidate.encode(probe)[0].tolist() == encoder._ids(probe)[0].as_py():
                return candidate
        return encoder

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        ids, list_indices, text_offsets = self._segment_ids(texts)
        return np.diff(
            sizes_to_offsets(pc.list_value_length(ids).to_numpy()[list_indices])[
                text_offsets
            ]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and the offsets delimiting each text."""
        ids, list_indices, text_offsets = self._segment_ids(texts)
        ordered_ids = ids.take(list_indices)
        return (
            ordered_ids.flatten().to_numpy(),
            ordered_ids.offsets.to_numpy()[text_offsets],
        )

    def _segment_ids(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return token id lists, each segment's index into them, and each text's segment offset."""
        data, text_offsets = get_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        for separator in self.separators:
            can_split = (
                _CAN_SPLIT_BEFORE_SPACE
                if separator in _SPACES
                else _CAN_SPLIT_BEFORE_MARK
            )
            prev_positions = np.flatnonzero(data[1:] == ord(separator))
            is_boundary[prev_positions[can_split[data[prev_positions]]] + 1] = True
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(segment_offsets), pa.py_buffer(data)
        segments = pa.LargeStringArray.from_buffers(
            len(segment_offsets) - 1, *buffers
        ).cast(pa.string())
        text_offsets = np.searchsorted(segment_offsets, text_offsets)
        first_segments = text_offsets[:-1][np.diff(text_offsets) > 0]

        distinct = segments.dictionary_encode()
        list_indices = distinct.indices.to_numpy().copy()
        list_indices[first_segments] = len(distinct.dictionary) + np.arange(
            len(first_segments)
        )
        ids = [
            self._later_ids(distinct.dictionary),
            self._ids(segments.take(first_segments)),
        ]
        return pa.concat_arrays(ids), list_indices, text_offsets

    def _later_ids(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of distinct mid-text segments, using a size-bounded cache."""
        if self._known.nbytes > _MEMORY_BYTES:
            # Evict the newest entries, since the segments seen first tend to be the most frequent.
            batches = self._known.to_batches()
            self._known = pa.Table.from_batches(
                batches[: 3 * len(batches) // 4], _SEGMENT_CACHE_SCHEMA
            )
        positions = pc.index_in(self._known["segment"], segments)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(segments)), hits)
        uncached = segments.take(misses)
        ids = [
            *self._known["ids"].filter(positions.is_valid()).chunks,
            self._ids(uncached, self.lead),
        ]
        if len(uncached):
            self._known = pa.concat_tables(
                [
                    self._known,
                    pa.table([uncached, ids[-1]], schema=_SEGMENT_CACHE_SCHEMA),
                ]
            )
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate([hits, misses])))

    def _ids(self, texts: pa.Array, lead: str = "") -> pa.Array:
        ids_type = _SEGMENT_CACHE_SCHEMA.field("ids").type
        encoded = [
            pa.array(
                self._call([lead + text for text in texts[rows].to_numpy(False)]),
                ids_type,
            )
            for rows in slice_by_bytes(texts, _BYTES_PER_CALL)
        ]
        ids = pa.chunked_array(encoded, ids_type).combine_chunks()
        return pc.list_slice(ids, len(self._call([lead])[0])) if lead else ids

    def _call(self, texts: list[str]) -> list[list[int]]:
        if isinstance(self._library, tokenizers.Tokenizer):
            return [
                e.ids
                for e in self._library.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        return self._library.encode(texts, num_threads=1)

    def _spellings(self) -> list[str]:
        tokenizer = self._library
        if isinstance(tokenizer, tokenizers.Tokenizer):
            return [
                tokenizer.decode([token_id], False)
                for token_id in range(tokenizer.get_vocab_size())
            ]
        return [
            tokenizer.id_to_piece(token_id).replace("▁", " ")
            for token_id in range(len(tokenizer))
        ]


def _get_worker_encoder(
    kind: str, content: bytes, separators: str, lead: str
) -> Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(kind, content, separators, lead)
