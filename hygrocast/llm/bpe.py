"""Encoding and decoding texts with a word-end BPE vocabulary, reusing shared chunks.

The vocabulary is a ``tokenizers`` JSON file whose pieces end words with
``</w>``, lower-case text and drop white space.  Results equal those of the
``tokenizers`` library (``add_special_tokens=False``); the work is laid out
for large corpora:

1. Texts become plain word lists (lower case, one space after each word),
   for whole batches at a time.
2. A rolling hash over their bytes cuts them into chunks wherever the
   content says so, so that documents which share a passage also share its
   chunks.  A chunk is encoded once per task and found again by its hash.
3. A cut may fall inside a word.  The ids of a chunk cover its whole words
   only, and the join is repaired by encoding again from the last word end
   before the cut to the first one after it.  No piece crosses a word end,
   so there the new ids agree exactly with those on both sides.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from hygrocast.llm.textbatch import Texts, byte_sums, find_words, runs, word_hashes

WORD_END = "</w>"

#: Bytes between cuts on average, and bytes that the rolling hash sees.
CHUNK_BYTES = 1024
HASH_BYTES = 32

#: Ids a task keeps for reuse (two bytes each) before it starts afresh.
KEPT_IDS = 1 << 25

#: Bytes of text whose distinct words are encoded together.
WORD_RUN_BYTES = 1 << 21

#: Documents whose results are returned together.
OUTPUT_ROWS = 2000

_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_SUFFIX = regex.compile(rb"'[strvmld]")

_LETTER, _DIGIT, _MARK, _SPACE = 1, 2, 3, 0
_KIND = np.full(256, _MARK, dtype=np.uint8)
_KIND[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = _SPACE
_KIND[ord("0"):ord("9") + 1] = _DIGIT
_KIND[ord("A"):ord("Z") + 1] = _KIND[ord("a"):ord("z") + 1] = _LETTER
_KIND[0x80:] = _LETTER
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LOWER[[0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0x20


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write the 256 bytes."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordBpe:
    """A vocabulary file, ready to encode and decode."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        vocabulary = self.library.get_vocab(with_added_tokens=True)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        letters, ranks = _byte_letters(), {}
        for piece, i in vocabulary.items():
            if piece not in self.special:
                ends = piece.endswith(WORD_END) and piece != WORD_END
                body = bytes(letters[c] for c in (piece[:-len(WORD_END)] if ends else piece))
                ranks[body + b" " * ends] = i
        # Here a space stands for the end of a word: no word holds one.
        self.ranks = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.pieces = np.full(max(vocabulary.values()) + 1, "", dtype=object)
        self.digits = np.array([str(i) for i in range(len(self.pieces))], dtype=object)
        for piece, i in vocabulary.items():
            self.pieces[i] = piece
        self.ends_word = np.array([str(p).endswith(WORD_END) for p in self.pieces])
        self.kept: dict[tuple[int, int, int], np.ndarray] = {}
        self.kept_ids = 0

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text of a column, in order; null counts as empty."""
        for texts in runs(column):
            yield from self._encode_run(texts)

    def encode_by_word(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The same ids as ``encode`` gives, found by encoding each distinct word of a stretch of texts once."""
        for texts in runs(column, WORD_RUN_BYTES):
            prepared, whole = word_lists(texts, self.special)
            words = find_words(prepared)
            _, at, which = np.unique(word_hashes(prepared, words), return_index=True, return_inverse=True)
            data = prepared.data.tobytes()
            spelled = b"".join([data[a:b] for a, b in zip(words.starts[at].tolist(), (words.ends[at] + 1).tolist(), strict=True)])
            pool = self._ids(spelled)
            stops = np.flatnonzero(self.ends_word[pool]) + 1
            sizes = np.diff(stops, prepend=0)
            lengths = sizes[which]
            last = np.cumsum(lengths)
            flat = pool[np.repeat((stops - sizes)[which] - (last - lengths), lengths) + np.arange(int(lengths.sum()))]
            bounds = np.concatenate([[0], last])[words.first]
            for row in range(len(texts)):
                if row in whole:
                    yield np.array(self.library.encode(whole[row], add_special_tokens=False).ids, dtype=np.uint16)
                else:
                    yield flat[bounds[row]:bounds[row + 1]]

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(self.pieces[ids].tolist())

    def decimal(self, ids: np.ndarray) -> str:
        """The ids as decimal numbers joined by spaces."""
        return " ".join(self.digits[ids].tolist())

    def _encode_run(self, texts: Texts) -> Iterator[np.ndarray]:
        prepared, whole = word_lists(texts, self.special)
        cuts, hashes = chunks(prepared)
        data, spaces = prepared.data.tobytes(), np.flatnonzero(prepared.data == 0x20)
        # First word end at or after each cut, and the last one before the next cut.
        fresh = np.isin(cuts, prepared.offsets)
        after = np.searchsorted(spaces, cuts[:-1] - 1)
        begins = np.where(fresh[:-1], cuts[:-1], spaces[np.minimum(after, len(spaces) - 1)] + 1 if len(spaces) else 0)
        last = np.searchsorted(spaces, cuts[1:]) - 1
        stops = spaces[np.maximum(last, 0)] + 1 if len(spaces) else cuts[1:]
        rows = np.searchsorted(cuts, prepared.offsets)
        begins, stops, keys = begins.tolist(), stops.tolist(), hashes
        for row in range(len(texts)):
            if row in whole:
                yield np.array(self.library.encode(whole[row], add_special_tokens=False).ids, dtype=np.uint16)
                continue
            parts, done = [], int(prepared.offsets[row])
            for k in range(rows[row], rows[row + 1]):
                begin, stop = begins[k], stops[k]
                if stop <= begin:  # no whole word: the next join covers it
                    continue
                if begin > done:
                    parts.append(self._ids(data[done:begin]))
                parts.append(self._chunk(keys[k], data, begin, stop))
                done = stop
            if done < prepared.offsets[row + 1]:
                parts.append(self._ids(data[done:int(prepared.offsets[row + 1])]))
            yield np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint16)

    def _chunk(self, key: tuple[int, int, int], data: bytes, begin: int, stop: int) -> np.ndarray:
        ids = self.kept.get(key)
        if ids is None:
            ids = self._ids(data[begin:stop])
            if self.kept_ids > KEPT_IDS:
                self.kept.clear()
                self.kept_ids = 0
            self.kept[key] = ids
            self.kept_ids += len(ids)
        return ids

    def _ids(self, words: bytes) -> np.ndarray:
        return np.array(self.ranks.encode_ordinary(words.decode()), dtype=np.uint16)


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """The vocabulary at ``path``, read once per process."""
    return WordBpe(path)


def word_lists(texts: Texts, special: list[str]) -> tuple[Texts, dict[int, str]]:
    """Each text as lower-case words with one space after each; apart, texts with special pieces or unassigned characters.

    Texts of ASCII and the Latin-1 letters are done together as bytes, the
    others one by one with Unicode's rules.
    """
    data, n = texts.data, len(texts.data)
    kind, low = _KIND[data], _LOWER[data]
    high = data >= 0x80
    if high.any():
        # Two-byte letters from À to ÿ: C3 and a second byte, but for the signs × and ÷.
        lead = np.zeros(n, dtype=bool)
        lead[:-1] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        second = np.zeros(n, dtype=bool)
        second[1:] = lead[:-1]
        odd = high & ~lead & ~second
        low[second & (data < 0x9F)] += 0x20
    else:
        odd = high
    odd |= (data < 0x20) & (kind == _MARK)
    for m in _SUFFIX.finditer(low.tobytes()):
        odd[m.start()] = True
    one_by_one = dict.fromkeys((np.searchsorted(texts.offsets, np.flatnonzero(odd), side="right") - 1).tolist())
    whole: dict[int, str] = {}
    raw = data.tobytes()
    for row in one_by_one:
        text = one_by_one[row] = raw[texts.offsets[row]:texts.offsets[row + 1]].decode()
        # Python and the library may know different versions of Unicode; characters new to one of them are left to the library.
        if any(unicodedata.category(c) == "Cn" for c in set(text)):
            whole[row] = text
    for name in special:
        at = raw.find(name.encode())
        while at >= 0:
            row = int(np.searchsorted(texts.offsets, at, side="right")) - 1
            whole[row] = raw[texts.offsets[row]:texts.offsets[row + 1]].decode()
            at = raw.find(name.encode(), at + 1)
    # A word ends where the kind of character changes, and after each digit.
    gap = np.zeros(n + 1, dtype=bool)
    gap[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
    gap[texts.offsets] = True
    gap[1:] &= kind != _SPACE
    gap[0] = False
    shift = np.cumsum(gap)
    out = np.full(n + int(shift[-1]), 0x20, dtype=np.uint8)
    out[np.arange(n) + shift[:-1]] = low
    offsets = texts.offsets + shift[texts.offsets]
    if one_by_one or whole:
        parts, sizes = [], []
        for row in range(len(texts)):
            if row in whole:
                part = b""
            elif row in one_by_one:
                part = _words_of(one_by_one[row]).encode()
            else:
                part = out[offsets[row]:offsets[row + 1]].tobytes()
            parts.append(part)
            sizes.append(len(part))
        out, offsets = np.frombuffer(b"".join(parts), dtype=np.uint8), np.concatenate([[0], np.cumsum(sizes)])
    return Texts(texts.first_row, out, offsets.astype(np.int64)), whole


def _words_of(text: str) -> str:
    text = unicodedata.normalize("NFC", text)
    low = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
    return "".join(w + " " for w in _WORDS.findall(low))


def chunks(texts: Texts) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Content-defined cuts (each text's ends among them) and a 128-bit key of each chunk with its length."""
    n = len(texts.data)
    (a, down), (b, _) = byte_sums(texts.data, 0), byte_sums(texts.data, 1)
    rolling = (a[HASH_BYTES:] - a[:max(0, n + 1 - HASH_BYTES)]) * down[:max(0, n + 1 - HASH_BYTES)]
    inner = np.flatnonzero(rolling >> np.uint64(64 - CHUNK_BYTES.bit_length() + 1) == 0) + HASH_BYTES
    cuts = np.union1d(inner, texts.offsets)
    first, second = ((s[cuts[1:]] - s[cuts[:-1]]) * down[cuts[:-1]] for s in (a, b))
    return cuts, list(zip(first.tolist(), second.tolist(), np.diff(cuts).tolist(), strict=True))


def encoded(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
            fields: str = "ids array<int>, decoded string",
            derive: Callable[[WordBpe, np.ndarray], tuple] | None = None, by_word: bool = False) -> DataFrame:
    """Each document's key and what ``derive`` makes of its ids: by default the ids and the text decoded from them.

    A null text counts as empty.  ``derive`` runs where the ids are made, so
    that long id lists need not leave the task; it returns one value for each
    of ``fields``.  ``by_word`` reuses single words instead of chunks, which
    is faster where documents share few passages.
    """
    derive = derive or (lambda model, ids: (ids.tolist(), model.decode(ids)))
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()
    schema = StructType.fromDDL(f"key {key_type}, {fields}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(vocabulary)
        arrow = to_arrow_schema(schema)
        for batch in batches:
            encode = model.encode_by_word if by_word else model.encode
            for begin in range(0, len(batch), OUTPUT_ROWS):
                part = batch.slice(begin, OUTPUT_ROWS)
                made = [derive(model, ids) for ids in encode(part["text"])]
                columns = list(zip(*made, strict=True)) if made else [[] for _ in range(len(arrow) - 1)]
                yield pa.RecordBatch.from_arrays(
                    [part["key"].cast(arrow.field(0).type), *(pa.array(c, f.type) for c, f in zip(columns, list(arrow)[1:], strict=True))], schema=arrow)

    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
