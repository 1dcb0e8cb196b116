"""Token ids of texts, with each distinct word encoded once.

The byte-level tokenizer never merges across the border between a visible
character and a following space, so a text may be cut there and its parts
encoded apart.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_WORDS = 400_000
WORDS_AT_ONCE = 500
END = np.uint32(0)
# How byte-level vocabularies write a space.
SPACE = "\u0120"

# A space after other white space belongs with it, so such texts are cut only after visible characters.
_JOINED_SPACE = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S) ")


class WordEncoder:
    """Encodes texts with a tokenizer file, remembering words in a bounded cache.

    A full cache becomes the older one, from which words still in use move to the new.
    """

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker for each core
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._cached_words = cached_words
        self._ids: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._after_space = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._after_space[[i for token, i in self._tokenizer.get_vocab().items() if token.startswith(SPACE)]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it.

        Words without spaces of their own are encoded as one text, many times
        faster than one by one; each then begins at an id that begins with a space.
        """
        if not words or any(" " in w for w in words):
            return self._encode([" " + w for w in words])
        ids = np.frombuffer(self._encode([" " + " ".join(words)])[0], "<u4")
        starts = np.flatnonzero(self._after_space[ids])
        if len(starts) != len(words):
            return self._encode([" " + w for w in words])
        data, edges = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
        return [data[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]

    def _known(self, words: list[str]) -> list[bytes]:
        """The ids of each of these distinct words with a space before it, from the cache or new to it."""
        if len(self._ids) + len(words) > self._cached_words:
            self._older, self._ids = self._ids, {}
        found = list(map(self._ids.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        for i in missing:
            found[i] = self._older.get(words[i])
        unseen = sorted((i for i in missing if found[i] is None), key=lambda i: " " in words[i])
        for at in range(0, len(unseen), WORDS_AT_ONCE):
            some = unseen[at:at + WORDS_AT_ONCE]
            for i, ids in zip(some, self._encode_words([words[i] for i in some]), strict=True):
                found[i] = ids
        self._ids.update((words[i], found[i]) for i in missing)
        return found

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Each text's ids, ended by one ``END``; a null text has only the end."""
        if not texts:
            return []
        # The head of a text has no space before it, and is encoded apart from the words after it.
        cut = {i: _CUT.split(t) for i, t in enumerate(texts) if t and _JOINED_SPACE.search(t)}
        order = [*(i for i in range(len(texts)) if i not in cut), *cut]
        plain = [(texts[i] or "").partition(" ") for i in order[:len(texts) - len(cut)]]
        heads = self._encode([*(head for head, _, _ in plain), *(parts[0] for parts in cut.values())])
        rests = pc.split_pattern(pa.array([rest if space else None for _, space, rest in plain], pa.large_string()), " ")
        if cut:
            rests = pa.concat_arrays([rests, pa.array([parts[1:] for parts in cut.values()], rests.type)])
        words = rests.flatten().dictionary_encode()
        end = END.tobytes()
        ids = [*self._known(words.dictionary.to_numpy(zero_copy_only=False).tolist()), *(end + head for head in heads), end]
        data, sizes = np.frombuffer(b"".join(ids), "<u4"), np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        # Each head goes before its words, and brings the end of the text before it.
        before = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(rests), 0).to_numpy(zero_copy_only=False))])
        parts = np.insert(words.indices.to_numpy().astype(np.int64), before, np.arange(len(ids) - len(before), len(ids)))
        size = sizes[parts]
        starts = np.cumsum(size) - size
        joined = data[np.repeat((np.cumsum(sizes) - sizes)[parts] - starts, size) + np.arange(size.sum())][1:]
        edges = starts[before + np.arange(len(before))].tolist()
        out: list[np.ndarray] = [joined] * len(texts)
        for i, a, b in zip(order, edges[:-1], edges[1:], strict=True):
            out[i] = joined[a:b]
        return out


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder, whose words the next task finds in place."""
    return WordEncoder(path)


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
