"""What byte-level byte-pair tokenizers have in common: their files, special strings and independent chunks.

The split pattern of these tokenizers never joins text across a single space that stands between
two other visible characters, except that the space goes with what follows. Text cut there can be
tokenized chunk by chunk, and chunks that repeat need to be tokenized once.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import SparkSession

#: White space as the tokenizers know it; U+001C to U+001F are not among it.
SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Splits text into the pieces within which bytes may merge.
PIECE_PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

_CUT = re.compile(r" (?!\s)(?<!\s\s)")


def read_tokenizer_file(spark: SparkSession, path: str) -> str:
    """The JSON text of a tokenizer file on any file system that Spark reads."""
    return spark.read.text(path, wholetext=True).first()[0]


class SpecialStrings:
    """Strings that the tokenizer takes out of a text, each as one token, before anything else."""

    def __init__(self, tokenizer_json: str):
        self.ids = {t["content"]: t["id"] for t in json.loads(tokenizer_json).get("added_tokens", [])}
        longest_first = sorted(self.ids, key=len, reverse=True)
        self._pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.ids else None

    def parts(self, text: str) -> list[str]:
        """Ordinary text at even places, special strings at odd ones."""
        if self._pattern is None or not any(s in text for s in self.ids):
            return [text]
        return self._pattern.split(text)


class ChunkMemory(dict):
    """What has been worked out for chunks of text, for one worker process.

    New entries go to a young generation of at most ``size``; when it is full it becomes the old one,
    and the old one is forgotten but for entries used again since. Common words thus stay and
    memory stays bounded.
    """

    def __init__(self, compute, size: int):
        super().__init__()
        self._compute, self._size, self._old = compute, size, {}

    def __missing__(self, chunk: str):
        value = self._old.get(chunk)
        if value is None:
            value = self._compute(chunk)
        if len(self) >= self._size:
            self._old = dict(self)
            self.clear()
        self[chunk] = value
        return value


def byte_letters() -> list[str]:
    """The letter that stands for each byte in tokenizer files: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def chunks(text: str) -> list[str]:
    """Cut ``text`` where tokens never join; every chunk but the first had one space before it."""
    return _CUT.split(text)
