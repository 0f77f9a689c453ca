"""Tokenize and hash batches of text directly on their UTF-8 bytes, without creating a Python object per word."""

import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.vectors import GOLDEN_GAMMA, expand_groups, mix64, sizes_to_offsets

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_PUNCTUATION_AS_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# U+2000 to U+203F in UTF-8: typographic spaces, dashes and quotation marks.
_TYPOGRAPHIC_MARKS = re.compile(rb"\xe2\x80[\x80-\xbf]")


class TokenizedTexts:
    """The words of a batch of texts, stored as offsets into a flat byte buffer.

    ``data`` holds the newline-terminated bytes of each text, and ``text_starts`` holds their start offsets.
    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owner[i]``. Text ``t`` has ``counts[t]`` words,
    starting at word ``firsts[t]``. With ``folded``, texts are lowercased and punctuation also acts as a delimiter.
    """

    def __init__(self, texts: pa.Array, folded: bool = False):
        terminated = pc.binary_join_element_wise(
            (pc.utf8_lower(texts) if folded else texts).cast(pa.string()), "", "\n"
        )
        self.text_count = len(texts)
        self.text_starts = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        num_bytes = self.text_starts[-1]
        padded = b"".join(
            [terminated.buffers()[2][:num_bytes] if num_bytes else b"", bytes(8)]
        )
        if folded:
            padded = _TYPOGRAPHIC_MARKS.sub(
                b"   ", padded.translate(_PUNCTUATION_AS_SPACE)
            )
        self.data = np.frombuffer(padded, np.uint8, num_bytes)
        self._eight_bytes_at = np.ndarray(num_bytes, "<u8", padded, strides=1)

        in_word = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts)
        self.owner = np.repeat(np.arange(self.text_count), self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds give independent hashes."""
        return self.span_hashes(self.starts, self.ends, seed)

    def span_hashes(
        self, starts: np.ndarray, ends: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of each span of ``data``, computed by summing the hashes of its 8-byte chunks."""
        salt = mix64(np.array([seed]))
        lengths = ends - starts
        hashes = mix64(self._piece(starts, lengths) ^ salt)
        long_spans = np.flatnonzero(lengths > 8)
        span_idx, chunk_idx = expand_groups((lengths[long_spans] - 1) // 8)
        span_idx = long_spans[span_idx]
        offsets = 8 * chunk_idx + 8
        chunks = self._piece(starts[span_idx] + offsets, lengths[span_idx] - offsets)
        np.add.at(
            hashes, span_idx, mix64(chunks ^ mix64(offsets.view(np.uint64) + salt))
        )
        return mix64(hashes + lengths.view(np.uint64))

    def windows(self, width: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of every n-gram of ``width`` words within a single text."""
        word_hashes = self.hashes(seed)
        num_windows = max(0, len(word_hashes) - width + 1)
        hashes = np.zeros(num_windows, np.uint64)
        for offset in range(width):
            hashes *= GOLDEN_GAMMA
            hashes += word_hashes[offset : offset + num_windows]
        window_starts = np.flatnonzero(
            self.owner[:num_windows] == self.owner[width - 1 :]
        )
        return window_starts, mix64(hashes[window_starts])

    def covered(self, window_starts: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words covered by the windows beginning at ``window_starts``."""
        mask = np.zeros(len(self.starts), bool)
        for offset in range(width):
            mask[window_starts + offset] = True
        return mask

    def count_words(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.bincount(self.owner[mask], minlength=self.text_count)

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes of ``data`` selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.text_starts))

    def _piece(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to the first eight bytes of each span as an integer."""
        return self._eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def compute_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's text index and hash, ordered by text. A text under ``width`` words yields one shingle."""
    tokens = TokenizedTexts(texts)
    window_starts, hashes = tokens.windows(width)
    text_idx = tokens.owner[window_starts]
    short_texts = np.flatnonzero(tokens.counts < width)
    if len(short_texts) == 0:
        return text_idx, hashes
    short_idx, offsets = expand_groups(tokens.counts[short_texts])
    word_idx = tokens.firsts[short_texts][short_idx] + offsets
    short_hashes = np.zeros(len(short_texts), np.uint64)
    np.add.at(
        short_hashes,
        short_idx,
        mix64(
            tokens.span_hashes(tokens.starts[word_idx], tokens.ends[word_idx])
            + offsets.view(np.uint64)
        ),
    )
    insert_idx = np.searchsorted(text_idx, short_texts)
    return np.insert(text_idx, insert_idx, short_texts), np.insert(
        hashes, insert_idx, mix64(short_hashes)
    )
