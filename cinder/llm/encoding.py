"""Fast encoding of whole texts with the tokenizers library.

Both kinds of tokenizer used here split a text before every single space that follows a non-blank, and never merge
across such a split. A text is therefore the concatenation of its space-separated pieces, each encoded alone. Natural
text repeats most pieces, so each worker encodes a piece once, in multithreaded batches, and looks it up afterwards.
Texts with adjacent blanks, where the rule doesn't hold, are encoded whole, as are texts that hold a special token.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Adjacent blanks of any kind, or one at the end. Python searches a pattern faster if it has a single beginning.
IRREGULAR = re.compile(r"\s(?:\s|\Z)")
#: A Latin letter and a mark after it (in RE2's syntax); byte-level tokenizers always split between them.
WORD_END = r"([A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{24f}])([!-/:-@\[-`{-~])"
#: Bytes that a remembered piece takes besides its text and ids, about.
OVERHEAD = 150


class PieceEncoder:
    """Encode texts to little-endian 32-bit ids.

    ``encode_batch`` takes a list of strings and returns their id lists. ``opens_piece`` says by id whether a token
    begins with the tokenizer's word marker; ``joint`` is what precedes every piece but the first: a space for
    tokenizers that keep it, nothing for those that put a marker before every text. Texts that hold one of ``special``
    are encoded whole. Remembered pieces take up to twice ``room`` bytes; forgetting changes speed but no result.
    """

    def __init__(self, encode_batch: Callable[[list[str]], list[list[int]]], opens_piece: np.ndarray, joint: str,
                 special: Iterable[str] = (), room: int = 24 << 20):
        self.encode_batch, self.opens_piece, self.joint = encode_batch, opens_piece, joint
        self.special = list(special)
        self.room, self.taken = room, 0
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def forget(self) -> None:
        """Drop all remembered pieces and give the memory back, for a worker that may stay idle beside later work."""
        self.known, self.older, self.taken = {}, {}, 0
        pa.default_memory_pool().release_unused()

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, dtype="<u4").tobytes() for ids in self.encode_batch(texts)]

    def _irregular(self, text: str) -> bool:
        return text[:1].isspace() or IRREGULAR.search(text) is not None or any(s in text for s in self.special)

    def _learn(self, pieces: list[str], run: int = 300) -> None:
        """Encode new pieces in long runs, and cut the ids where a word marker opens the next piece."""
        runs = [pieces[i:i + run] for i in range(0, len(pieces), run)]
        for part, ids in zip(runs, self.encode_batch([self.joint + " ".join(r) for r in runs])):
            flat = np.array(ids, dtype="<u4")
            cuts = np.flatnonzero(self.opens_piece[flat])
            if len(cuts) != len(part):
                self.known.update(zip(part, self._ids([self.joint + p for p in part])))
                continue
            raw, ends = flat.tobytes(), [*(cuts[1:] * 4).tolist(), len(flat) * 4]
            self.known.update(zip(part, (raw[a:b] for a, b in zip((cuts * 4).tolist(), ends))))

    def _encode_irregular(self, texts: list[str]) -> tuple[list[bytes], set[int]]:
        """(ids by text, empty for regular ones; which texts are irregular)."""
        out: list[bytes] = [b""] * len(texts)
        whole = [i for i, t in enumerate(texts) if self._irregular(t)]
        for i, ids in zip(whole, self._ids([texts[i] for i in whole])):
            out[i] = ids
        return out, set(whole)

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """One byte string of ids per text; NULL and empty texts have none."""
        texts = [t or "" for t in texts]
        out, skip = self._encode_irregular(texts)
        split = {i: t.split(" ") for i, t in enumerate(texts) if t and i not in skip}
        heads = list({p[0] for p in split.values()})
        head_ids = dict(zip(heads, self._ids(heads)))
        if self.taken > self.room:
            self.known, self.older, self.taken = {}, self.known, 0
        new = set().union(*(p[1:] for p in split.values())).difference(self.known)
        again = new.intersection(self.older)
        self.known.update((p, self.older[p]) for p in again)
        self._learn(list(new - again))
        look = self.known.__getitem__
        self.taken += sum(map(len, new)) + sum(map(len, map(look, new))) + OVERHEAD * len(new)
        for i, pieces in split.items():
            out[i] = head_ids[pieces[0]] + b"".join(map(look, pieces[1:]))
        return out


class BulkEncoder(PieceEncoder):
    """Encode many megabytes of text at a time for a byte-level tokenizer, without a Python object per word.

    Arrow splits the texts, finds the distinct words and puts their ids together again. Marks and line breaks behind a
    word count as pieces of their own. Nothing is remembered from batch to batch.
    """

    def _words(self, words: pa.StringArray, run: int = 300) -> pa.LargeBinaryArray:
        """The ids of distinct words, each after a space."""
        starts = np.append(np.arange(0, len(words), run), len(words))
        runs = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), words), " ").to_pylist()
        ids = [np.array(i, dtype="<u4") for i in self.encode_batch([" " + r for r in runs])]
        opening = [np.flatnonzero(self.opens_piece[i]) for i in ids]
        if [len(o) for o in opening] != np.diff(starts).tolist():
            return pa.array(self._ids([" " + w for w in words.to_pylist()]), pa.large_binary())
        before = np.cumsum([0] + [len(i) for i in ids])
        ends = np.concatenate([*(o + b for o, b in zip(opening, before)), before[-1:]]) * 4
        return _binary(ends, pa.py_buffer(np.concatenate([*ids, np.empty(0, "<u4")])))

    def _pieces(self, pieces: pa.StringArray) -> pa.LargeBinaryArray:
        """The ids of distinct pieces, each after a space. No piece holds a space, so spaces mark where it is split."""
        parts = pc.replace_substring(pc.replace_substring_regex(pieces, WORD_END, r"\1 \2"), "\n", " \n ")
        parts = pc.split_pattern(parts, " ")
        first = np.zeros(len(parts.values), dtype=bool)
        first[parts.offsets.to_numpy()[:-1]] = True
        words, others = (parts.values.filter(pa.array(which)).dictionary_encode() for which in (first, ~first))
        which = np.empty(len(first), dtype=np.int64)
        which[first], which[~first] = words.indices, others.indices.to_numpy() + len(words.dictionary)
        ids = [self._words(words.dictionary), pa.array(self._ids(others.dictionary.to_pylist()), pa.large_binary())]
        return _joined(pa.concat_arrays(ids), pa.array(which), parts.offsets)

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        texts = [t or "" for t in texts]
        out, skip = self._encode_irregular(texts)
        split = {i: t.partition(" ") for i, t in enumerate(texts) if t and i not in skip}
        heads = self._ids([head for head, _, _ in split.values()])
        lists = pc.split_pattern(pa.array([rest or None for _, _, rest in split.values()], pa.string()), " ")
        pieces = lists.flatten().dictionary_encode()
        for i, head, ids in zip(split, heads, _joined(self._pieces(pieces.dictionary), pieces.indices, lists.offsets)):
            out[i] = head + ids.as_py()
        return out


def _binary(ends: np.ndarray, data: pa.Buffer) -> pa.LargeBinaryArray:
    """Byte strings that lie one after another in ``data``, cut at ``ends``."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1,
                                            [None, pa.py_buffer(ends.astype(np.int64)), data])


def _joined(values: pa.LargeBinaryArray, which: pa.Array, offsets: pa.Array) -> pa.LargeBinaryArray:
    """``values[which]``, with those between two offsets joined into one."""
    found = values.take(which)
    _, ends, data = found.buffers()
    return _binary(np.frombuffer(ends, np.int64)[offsets.to_numpy()], data)


def by_size(batches: Iterable[pa.RecordBatch], column: int, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut where a column's texts pass another ``most`` bytes; split into pieces, texts take far more room."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def threaded_batches(tokenizer) -> Callable[[list[str]], list[list[int]]]:
    """The tokenizer's own multithreaded batch encoding, without special tokens."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
    batch = getattr(tokenizer, "encode_batch_fast", tokenizer.encode_batch)
    return lambda texts: [e.ids for e in batch(texts, add_special_tokens=False)]


@functools.lru_cache(maxsize=1)
def byte_level_encoder(tokenizer_json: str, special_as_text: bool = False,
                       kind: type[PieceEncoder] = PieceEncoder) -> PieceEncoder:
    """An encoder for a byte-level BPE tokenizer file.

    A special token written in a text gets its own id, as the library has it, or with ``special_as_text`` those of
    ordinary text. A Python worker keeps the encoder, with the pieces it knows, for its later tasks.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = special_as_text
    special = [] if special_as_text else [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    return kind(threaded_batches(tokenizer), opening_tokens(tokenizer, "\u0120"), joint=" ", special=special)


def byte_level_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level token: printable ones stand for themselves, others lie from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_level_tokens(tokenizer_json: str) -> list[bytes]:
    """By id, the bytes of a byte-level BPE's tokens."""
    from tokenizers import Tokenizer

    vocab, byte = Tokenizer.from_str(tokenizer_json).get_vocab(with_added_tokens=True), byte_level_alphabet()
    tokens = [b""] * (max(vocab.values()) + 1)
    for token, i in vocab.items():
        tokens[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
    return tokens


def plain_encoding(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """A byte-level BPE tokenizer file on the tiktoken library, which is twice as fast on texts that repeat few words.

    Special tokens in a text are ordinary text. Needs a vocabulary whose ids follow the order of its merges.
    """
    import json

    import tiktoken

    model = json.loads(tokenizer_json)["model"]
    made = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    if any(model["vocab"][token] != 256 + i for i, token in enumerate(made)):
        raise ValueError("the vocabulary's ids don't follow its merges")
    tokens = byte_level_tokens(tokenizer_json)[:256 + len(made)]
    split = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    own = tiktoken.Encoding("plain", pat_str=split, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    return lambda text: own.encode_to_numpy(text, disallowed_special=())


def opening_tokens(tokenizer, marker: str) -> np.ndarray:
    """By id, whether the token begins with the word marker."""
    vocab = tokenizer.get_vocab(with_added_tokens=True)
    opens = np.zeros(max(vocab.values()) + 1, dtype=bool)
    opens[[i for token, i in vocab.items() if token.startswith(marker)]] = True
    return opens


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_text(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
