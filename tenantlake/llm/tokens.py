"""Token ids of whole texts, with the ids of recurring words kept at hand."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

MOST_KEPT = 1_000_000  # pieces of text whose ids a worker keeps; bounds its memory


def tokenizer_text(name_or_path: str, folder: str | None = None) -> str:
    """The JSON of a tokenizer file: a path, or a name in ``folder``, which is
    the environment's TOKENIZER_DIR unless given."""
    folder = folder or os.environ.get("TOKENIZER_DIR", "")
    with open(os.path.join(folder, name_or_path), encoding="utf-8") as file:
        return file.read()


def shared_tokenizer(spark: SparkSession, definition: str):
    """``definition`` sent to each executor once; see ``encoder``."""
    return spark.sparkContext.broadcast(definition)


@cache
def encoder(definition: str) -> Encoder:
    """One encoder per worker process, so that its kept pieces serve all tasks."""
    return Encoder(definition)


class Encoder:
    """Encodes texts as ``tokenizers`` does when it adds no special tokens. Those
    that a text itself holds get their own ids.

    A tokenizer first splits a text into pre-tokens and never merges across
    them. Where every single space is such a border, a text is cut at its
    spaces and each distinct piece is encoded only once. For tokenizers of
    other kinds, and where a text holds an added token, which changes the
    borders around it, whole texts are encoded.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        parts = json.loads(definition)
        splitter = parts.get("pre_tokenizer") or {}
        first = (splitter.get("pretokenizers") or [{}])[0]
        added = parts.get("added_tokens") or []
        self._added = [x["content"] for x in added]
        # One that is looked for in normalized text can't be told from the text given.
        plain = parts.get("normalizer") is None or not any(x["normalized"] for x in added)
        # Either a space opens the pre-token after it, or it belongs to none.
        self._opening = (
            parts.get("normalizer") is None and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
        )
        self._dropped = plain and first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert") is True
        self._words = self._opening or self._dropped and _keeps_words(parts)
        self._lowers = '"Lowercase"' in json.dumps(parts.get("normalizer"))
        self._kept: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian integers of ``dtype``."""
        given = pa.array(texts, pa.large_string())
        holds = np.zeros(len(texts), bool)
        for token in self._added:
            holds |= pc.match_substring(given, token).to_numpy(zero_copy_only=False)
        if not holds.any():
            return self._joined(texts)
        found = self._joined(["" if whole else x for x, whole in zip(texts, holds, strict=True)])
        for i in np.flatnonzero(holds):
            found[i] = self._whole(texts[i])
        return found

    def _joined(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without added tokens, put together from their pieces'."""
        pieces = self._pieces(texts)
        ends = pieces.offsets.to_numpy()
        coded = pieces.flatten().dictionary_encode()
        ids = self._ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        data, sizes = np.frombuffer(b"".join(ids), self.dtype), np.fromiter(map(len, ids), np.int64, len(ids))
        sizes //= self.dtype.itemsize
        places, codes = np.cumsum(sizes) - sizes, coded.indices.to_numpy()
        after = np.r_[0, np.cumsum(sizes[codes])]
        found = data[np.repeat(places[codes] - after[:-1], sizes[codes]) + np.arange(after[-1])]
        bounds = after[ends - ends[0]]
        return [found[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:], strict=True)]

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """Ids of distinct pieces; those not yet kept are encoded."""
        if len(self._kept) > MOST_KEPT:
            self._kept = {"": b""}
        kept, cut = self._kept, self._opening or self._dropped
        found = list(map(kept.get, pieces))
        for i, piece in enumerate(pieces):
            if found[i] is not None:
                continue
            if not cut or piece.isalpha():
                found[i] = kept.get(piece) or self._encoded(piece)
            elif piece[-1] in _ENDS and piece[piece[0] == " " : -1].isalpha():
                word, end = piece[:-1], piece[-1]
                found[i] = (kept.get(word) or self._encoded(word)) + (kept.get(end) or self._encoded(end))
            else:
                parts = _PART.findall(piece) if _PLAIN.fullmatch(piece) else [piece]
                found[i] = b"".join([kept.get(x) or self._encoded(x) for x in parts])
        return found

    def _encoded(self, part: str) -> bytes:
        word = part.lower() if self._lowers else part
        if self._words and word[word[0] == " " :].isalpha() and (part.isascii() or max(part) < "\u0250"):
            # A Latin word is one pre-token, so that the model alone is enough.
            if not (word.isascii() and word.isalpha()):
                word = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = [x.id for x in self._model.tokenize(word)]
            data = array(self.dtype.char, ids).tobytes()
        else:
            data = self._whole(part)
        self._kept[part] = data
        return data

    def _whole(self, text: str) -> bytes:
        return array(self.dtype.char, self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _pieces(self, texts: list[str]) -> pa.LargeListArray:
        """Each text's pieces, in order."""
        if self._dropped:
            return pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        if not self._opening:
            return pa.array([[x] for x in texts], pa.large_list(pa.large_string()))
        # A character that no text has marks the borders, each before a space.
        given = pa.array(texts, pa.large_string())
        mark = next(c for c in map(chr, range(1, 0xD800)) if not pc.any(pc.match_substring(given, c)).as_py())
        marked = pc.replace_substring(given, " ", mark + " ")
        within = [_WITHIN_SPACES.search(x) is not None for x in texts]
        if any(within):
            own = [_BEFORE_WORD.sub(mark, x) for x, inside in zip(texts, within, strict=True) if inside]
            marked = pc.replace_with_mask(marked, pa.array(within), pa.array(own, pa.large_string()))
        return pc.split_pattern(marked, mark)


def _keeps_words(parts: dict) -> bool:
    """Does a tokenizer that splits by a pattern make one pre-token of every Latin
    word, changed in nothing but its case?"""
    normalizer = parts.get("normalizer") or {"type": "Sequence", "normalizers": []}
    split, *others = parts["pre_tokenizer"]["pretokenizers"]
    before, letters, _ = split["pattern"].get("Regex", "").partition(r"[\p{L}]+|")
    return (
        all(x["type"] in ("NFC", "Lowercase") or x["type"] == "Replace" and x["pattern"] == {"Regex": r"\s+"}
            for x in normalizer.get("normalizers", [normalizer]))
        and bool(letters) and re.fullmatch(r"('\w+\|)*", before) is not None
        and [(x["type"], x.get("add_prefix_space"), x.get("use_regex")) for x in others] == [("ByteLevel", False, False)]
    )


# Byte-level models write each byte as a letter: visible ones as themselves, the
# others as the letters from U+0100 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
_BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}
# A space with white space on both sides may be the middle of one pre-token.
_WITHIN_SPACES = re.compile(r"\s (?:\s|\Z)")
_BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")
# Words and ASCII punctuation (but apostrophes, which may open a pre-token with
# letters) are always separate pre-tokens, and so is a line feed between them.
_WORD, _MARKS = r"[^\W_]++", r"[!-&(-/:-@\[-^`{-~]++"
_PLAIN = re.compile(rf"(?: (?=\S))?(?:{_WORD}|{_MARKS}|\n(?=\S))++")
_PART = re.compile(rf" ?{_WORD}| ?{_MARKS}|\n")
_ENDS = frozenset(x for x in map(chr, range(128)) if re.fullmatch(_MARKS, x))
