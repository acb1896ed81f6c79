"""Encoding texts with a tokenizer, each different word only once per worker process."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate, islice, pairwise

import numpy as np

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_INNER_WORD = re.compile(f"[{_SPACE}]+[^{_SPACE}]+")
KEPT_WORDS, KEPT_CHARS = 1 << 20, 40


def splits_at_spaces(tokenizer_json: str) -> bool:
    """Whether the tokenizer encodes a text like its words, each with the white space before it, one by one.

    This holds for byte-level tokenizers that neither change a text before they
    split it nor add anything to the result: no token of theirs has white space
    after another character.
    """
    parts = json.loads(tokenizer_json)
    changes = any(parts.get(name) for name in ("normalizer", "post_processor", "truncation", "padding"))
    split = parts.get("pre_tokenizer") or {}
    by_bytes = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space", True)
    plain = all(
        not (t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(f"[{_SPACE}]", t["content"])) for t in parts.get("added_tokens") or []
    )
    return by_bytes and plain and not changes and not parts["model"].get("dropout")


def _token_bytes(tokenizer) -> np.ndarray:
    """The number of bytes that each id of a byte-level tokenizer stands for."""
    added = {i: len(t.content.encode()) for i, t in tokenizer.get_added_tokens_decoder().items()}
    sizes = {i: len(token) for token, i in tokenizer.get_vocab().items()} | added
    table = np.zeros(max(sizes, default=0) + 1, np.int64)
    table[list(sizes)] = list(sizes.values())
    return table


class _Known(dict):
    """Ids by word; a new word gets an empty place, to be filled later."""

    def __missing__(self, word: str) -> bytearray:
        place = self[word] = bytearray()
        return place


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids, as unsigned 32-bit integers.

    It keeps the ids of up to ``KEPT_WORDS`` words of at most ``KEPT_CHARS``
    characters, so that frequent words are encoded once, also across the tasks
    of one worker process. Tokenizers for which that could change the result
    encode whole texts.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)

    def whole(texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    if not splits_at_spaces(tokenizer_json):
        return whole
    known = _Known()
    token_bytes = _token_bytes(tokenizer)

    def in_a_row(words: list[str]) -> list[bytes]:
        """Words that begin with white space and end without, encoded as one text and cut apart by their bytes."""
        if not words:
            return []
        (ids,) = whole(["".join(words)])
        ends = np.cumsum(token_bytes[np.frombuffer(ids, "u4")])
        wanted = np.fromiter(accumulate(len(w.encode()) for w in words), np.int64, len(words))
        cuts = np.searchsorted(ends, wanted)
        if len(ends) == 0 or ends[-1] != wanted[-1] or (ends[cuts] != wanted).any():  # some bytes have no token
            return whole(words)
        return [ids[a:b] for a, b in pairwise([0, *(4 * cuts + 4).tolist()])]

    def by_word(texts: list[str]) -> list[bytes]:
        nonlocal known
        before = len(known)
        coded = [list(map(known.__getitem__, _WORDS.findall(t))) for t in texts]
        new = list(islice(reversed(known), len(known) - before))
        inner = list(filter(_INNER_WORD.fullmatch, new))
        outer = list(set(new).difference(inner))
        for word, ids in zip(inner + outer, in_a_row(inner) + whole(outer), strict=True):
            known[word].extend(ids)
            known[word] = ids
        for word in new:
            if len(word) > KEPT_CHARS:
                del known[word]
        if len(known) > KEPT_WORDS:
            known = _Known()
        return [b"".join(c) for c in coded]

    return by_word
