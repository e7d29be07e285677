"""Token ids of whole texts with a public tokenizer, encoding each distinct word once."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from logsift.llm.words import text_bytes

#: Beyond this many words or ids the encoder keeps only words that several slices of text had.
MOST_WORDS, MOST_IDS = 400_000, 4_000_000
#: New words encoded in one text.
JOINED = 500
#: White space other than space and line feed, as UTF-8.
_OTHER_SPACE = [bytes([b]) for b in (9, 11, 12, 13, 28, 29, 30, 31)]
_WIDE_SPACE = [c.encode() for c in map(chr, (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))]
_WIDE_STARTS = sorted({c[:2] for c in _WIDE_SPACE})
_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
#: Marks that end a word; an apostrophe can go on with it.
_MARK[list(b"!#$%&*,.:;?")] = True


def tokenizer_path(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_pieces(texts: pa.Array, special: tuple[bytes, ...] = ()) -> tuple[pa.Array, np.ndarray]:
    """All texts cut into words with the space before them and line feeds, and where each text's pieces start.

    A run of line feeds is cut before its last one, and a word before a mark that follows an ASCII letter.
    Both byte-level and word-end BPE vocabularies cut a text at these places too, so encoding the pieces
    one by one gives the ids of the whole.  A text with other white space, several spaces in a row or
    one of the ``special`` tokens stays one piece.  Null and empty texts have none.
    """
    data, edges = text_bytes(texts)
    raw = data.tobytes()
    space, feed = data == 32, data == 10
    white = space | feed
    last = np.zeros(len(data), bool)
    filled = np.flatnonzero(np.diff(edges))
    last[edges[filled + 1] - 1] = True
    first = np.zeros(len(data), bool)
    first[edges[filled]] = True
    after_feed = np.append(False, feed[:-1]) & ~first
    before = [np.append(x[1:], False) & ~last for x in (white, space, feed)]
    odd = (space & (before[0] | last)) | (feed & (before[1] | (last & after_feed)))
    for code in _OTHER_SPACE:
        if code in raw:
            odd |= data == code[0]
    found = tuple(start for start in _WIDE_STARTS if start in raw)
    for code in (*special, *(c for c in _WIDE_SPACE if c.startswith(found))):
        at = raw.find(code)
        while at >= 0:
            odd[at] = True
            at = raw.find(code, at + len(code))
    cut = first | space | (feed & ~(after_feed & before[2])) | (after_feed & ~feed)
    cut[1:] |= _LETTER[data[:-1]] & _MARK[data[1:]]
    for text in np.unique(np.searchsorted(edges, np.flatnonzero(odd), "right") - 1).tolist():
        cut[edges[text] + 1:edges[text + 1]] = False
    starts = np.flatnonzero(cut)
    offsets = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(raw))
    return pieces, np.searchsorted(starts, edges)


def _word_edges(tokenizer: Tokenizer) -> tuple[np.ndarray, bool]:
    """Which ids are at one edge of a word, and whether it is the end.

    The end has a suffix where the vocabulary has one for it; otherwise the start holds the space.
    """
    end = json.loads(tokenizer.to_str())["model"].get("end_of_word_suffix")
    vocabulary = tokenizer.get_vocab()
    edges = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
    edges[[i for name, i in vocabulary.items() if (name.endswith(end) if end else name.startswith("\u0120"))]] = True
    return edges, bool(end)


class WordEncoder:
    """Encodes texts by looking up words met before."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.edges, self.at_end = _word_edges(self.tokenizer)
        #: Whether a word has the same ids with and without a space before it.
        self.free = self.at_end and len({tuple(self.tokenizer.encode(w, add_special_tokens=False).ids) for w in ("a", " a")}) == 1
        self.special = tuple(t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values())
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)
        self.uses = np.zeros(0, np.int64)

    def _gather(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some known words in a row, and where each word's ids end."""
        counts = self.starts[words + 1] - self.starts[words]
        ends = np.cumsum(counts)
        return self.ids[np.repeat(self.starts[words] - ends + counts, counts) + np.arange(counts.sum())], ends

    def _forget(self) -> None:
        """Keep the words used in more than one slice, but for long ones, and at most half of all."""
        often = (self.uses > 1) & (np.diff(self.starts) <= 16)
        keep = np.flatnonzero(often)[:MOST_WORDS // 2]
        names = list(self.known)
        self.known = {names[k]: i for i, k in enumerate(keep.tolist())}
        self.ids, ends = self._gather(keep)
        self.starts, self.uses = np.append(0, ends), self.uses[keep] // 2

    def _encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words not met before in a row, and how many each has.

        Words of letters after a space, or all words of letters if the space does not matter, are encoded
        many at a time, which takes half as long, and told apart by their edges.  Where the edges do not
        fit the words, each is encoded alone.
        """
        groups = []
        plain = [i for i, w in enumerate(words) if (w[1:].isalpha() if w[0] == " " else self.free and w.isalpha())]
        single = np.ones(len(words), bool)
        single[plain] = False
        alone = np.flatnonzero(single).tolist()
        parts = [plain[i:i + JOINED] for i in range(0, len(plain), JOINED)]
        between = " " if self.free else ""
        joined = self.tokenizer.encode_batch_fast([between.join([words[i] for i in p]) for p in parts], add_special_tokens=False)
        counts = np.zeros(len(words), np.int64)
        for part, coded in zip(parts, joined, strict=True):
            ids = np.array(coded.ids, np.uint32)
            at = np.flatnonzero(self.edges[ids]) + self.at_end
            if len(at) != len(part) or (at[-1] != len(ids) if self.at_end else at[0]):
                alone += part
                continue
            counts[part] = np.diff(at, prepend=0) if self.at_end else np.diff(at, append=len(ids))
            groups.append((part, ids))
        found = [e.ids for e in self.tokenizer.encode_batch_fast([words[i] for i in alone], add_special_tokens=False)]
        counts[alone] = np.fromiter(map(len, found), np.int64, len(found))
        groups.append((alone, np.fromiter(chain.from_iterable(found), np.uint32, counts[alone].sum())))
        order = np.concatenate([g for g, _ in groups]).astype(np.int64)
        ends = np.cumsum(counts[order])
        starts = np.empty(len(words), np.int64)
        starts[order] = ends - counts[order]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.concatenate([ids for _, ids in groups])[np.repeat(starts, counts) + within], counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has; null is empty."""
        pieces, edges = word_pieces(texts, self.special)
        coded = pieces.dictionary_encode()
        names = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        places = np.fromiter(map(self.known.get, names, repeat(-1)), np.int64, len(names))
        missing = np.flatnonzero(places < 0)
        if len(missing):
            new = [names[i] for i in missing.tolist()]
            ids, counts = self._encode_new(new)
            places[missing] = np.arange(len(new)) + len(self.known)
            self.known.update(zip(new, places[missing].tolist(), strict=True))
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(counts))
            self.ids = np.append(self.ids, ids)
            self.uses = np.append(self.uses, np.zeros(len(new), np.int64))
        self.uses[places] += 1
        ids, ends = self._gather(places[np.asarray(coded.indices)])
        if len(self.known) > MOST_WORDS or len(self.ids) > MOST_IDS:
            self._forget()
        return ids, np.diff(np.append(0, ends)[edges])


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per Python process and file."""
    return WordEncoder(path)


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append the end id to every text; returns the ids and where each text starts (one more)."""
    ends = np.cumsum(counts)
    return (np.insert(ids, ends, np.uint32(end_id)),
            np.concatenate([[0], ends + np.arange(1, len(counts) + 1)]).astype(np.int64))
