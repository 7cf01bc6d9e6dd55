"""Token ids of whole texts, with a published tokenizer's file.

Byte-pair encoding never joins characters across a blank, so the stretches between blanks can
be encoded one by one. They repeat a lot, and each Python worker remembers those it has met.
"""

from __future__ import annotations

import functools
import os
import re
from itertools import chain

import numpy as np

# Blanks other than the space and the line feed: tokenizers treat some of them in ways of their
# own, so texts that hold one are encoded in one go.
_OTHER_BLANK = re.compile(r"[^\S \n]")
# A full stop or comma after a letter always begins a token, so it is split off there.
_WORDS = re.compile(r"[^ \n.,]*[^\W\d_](?=[.,])|[^ \n]+")
# A word keeps the space before it; of a run of blanks, the last one goes its own way.
_SPACED_WORDS = re.compile(r" ?[^ \n.,]*[^\W\d_](?=[.,])| ?[^ \n]+|[ \n]+(?![^ \n])|[ \n]+")
# Stretches remembered by one worker: about 200 bytes each.
REMEMBERED = 250_000
_JOINED = 256


def tokenizer_path(name: str) -> str:
    """A tokenizer file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; special strings count as plain text."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.drops_blanks = not self._whole(" \n ")
        self.pattern = _WORDS if self.drops_blanks else _SPACED_WORDS
        self.known: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, stretches: list[str]) -> None:
        """Encode new stretches, many as one text; each token belongs to the one it begins in."""
        if not self.drops_blanks:  # only words after a space can follow each other unchanged
            for s in [s for s in stretches if s[0] != " " or len(s) == 1 or s[1] in " \n"]:
                self.known[s] = self._whole(s)
            stretches = [s for s in stretches if s not in self.known]
        between = 1 if self.drops_blanks else 0
        for i in range(0, len(stretches), _JOINED):
            group = stretches[i : i + _JOINED]
            found = self.tokenizer.encode((" " * between).join(group), add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            begins = np.fromiter((a for a, _ in found.offsets), "i8", len(found.ids))
            ends = np.cumsum([len(s) + between for s in group])
            cuts = [0, *(4 * np.searchsorted(begins, ends)).tolist()]
            self.known.update((s, ids[a:b]) for s, a, b in zip(group, cuts, cuts[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes."""
        whole = {i for i, t in enumerate(texts) if _OTHER_BLANK.search(t)}
        split = [[] if i in whole else self.pattern.findall(t) for i, t in enumerate(texts)]
        used = set(chain.from_iterable(split))
        if len(self.known) > REMEMBERED:
            self.known = {s: self.known[s] for s in used if s in self.known}
        new = used.difference(self.known)
        self._learn(list(new))
        return [self._whole(t) if i in whole else b"".join(map(self.known.__getitem__, s)) for i, (t, s) in enumerate(zip(texts, split))]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return TextEncoder(path)
