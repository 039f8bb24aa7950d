"""Byte-pair encoding and decoding with forced-boundary splitting.

Two neighbouring bytes that stand together inside no token of a vocabulary mark
a certain cut: no merge can ever reach across it, so the parts on both sides are
encoded independently and their ids put one after the other. Words are cut from
the text by the vocabulary's own pattern and then again inside. Most of them
repeat, so each is encoded once and then looked up.

The vocabulary, normalising and pre-tokenising rules come from a file of the
``tokenizers`` library, and the ids are those that the library gives for the
whole text.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer, models

from listwise.llm.byte_level import PATTERN, byte_letters

MOST_CACHED = 200_000  # fragments a worker remembers: half of them used lately, half before
SLICE_CHARS = 1 << 21  # of texts that are encoded before their ids are passed on

_SIMPLE = re.compile("[\x00-\u02ff]*")  # letters that no normal form composes or takes apart


def _pattern(spec: dict | None) -> regex.Pattern | None:
    """The pattern whose matches are a text's pre-tokens, if the rules are of a kind that has one."""
    parts = spec.get("pretokenizers", [spec]) if spec else []
    if not parts or parts[-1]["type"] != "ByteLevel" or parts[-1]["add_prefix_space"]:
        return None
    if len(parts) == 1 and parts[0]["use_regex"]:
        found = PATTERN
    elif len(parts) == 2 and not parts[1]["use_regex"] and parts[0]["type"] == "Split" \
            and (parts[0]["behavior"], parts[0]["invert"]) == ("Removed", True):
        found = parts[0]["pattern"]["Regex"]
    else:
        return None
    return regex.compile(found.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))


def _plain(pattern: str) -> re.Pattern:
    """The same pattern for texts of simple characters only, with classes spelt out: much faster to match."""
    def spelt(kind: str) -> str:
        return "".join(re.escape(chr(c)) for c in range(0x300)
                       if (chr(c) in "\t\n\x0b\x0c\r \x85\xa0" if kind == "White_Space" else unicodedata.category(chr(c))[0] == kind))

    inside, out = False, []
    for part in re.split(r"(\[\^?|\]|\\[pP]\{\w+\})", pattern):
        if part.startswith("\\"):
            chars = spelt(part[3:-1])
            part = chars if inside else f"[{'^' * (part[1] == 'P')}{chars}]"
        elif part[:1] in ("[", "]"):
            inside = part[0] == "["
        out.append(part)
    return re.compile("".join(out))


class _Remembered(dict):
    """Ids by fragment, computed when first asked for; what was not used lately is forgotten first."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode, self.before = encode, {}

    def __missing__(self, fragment: str) -> bytes:
        if len(self) >= MOST_CACHED // 2:
            self.before = dict(self)
            self.clear()
        found = self.before.get(fragment)
        found = self[fragment] = self.encode(fragment) if found is None else found
        return found


class FragmentEncoder:
    """Encodes texts fragment by fragment, with the ids of the library's encoding of the whole text."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self.path, self.model = path, self.library.model
        marks_ends = suffix or model.get("continuing_subword_prefix") or model.get("ignore_merges")
        self.inner = None if marks_ends else self.model
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.cuts = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.together = {a + b for token in vocab if token not in self.special
                         for a, b in pairwise(token.removesuffix(suffix) if suffix else token)}
        self.letters = byte_letters()
        self.pattern = _pattern(spec["pre_tokenizer"])
        self.plain = self.pattern and _plain(self.pattern.pattern)
        normal = self.library.normalizer
        self.lowers = bool(normal) and all(
            normal.normalize_str(chr(c)) == chr(c).lower() for c in range(0x300) if not chr(c).isspace())
        self.known = _Remembered(self._encode_word)

    def _encode_word(self, word: str) -> bytes:
        """Ids of one pre-token, cut at every pair of bytes that no token holds."""
        word = word.encode().decode("latin-1").translate(self.letters)
        if self.together.issuperset(map(add, word, word[1:])):
            return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()
        cuts = [i for i, pair in enumerate(map(add, word, word[1:]), 1) if pair not in self.together]
        ids = array("I")
        for a, b in pairwise([0, *cuts, len(word)]):
            model = self.model if b == len(word) else self.inner or self._inner_model()
            ids.extend([t.id for t in model.tokenize(word[a:b])])
        return ids.tobytes()

    def _inner_model(self) -> models.BPE:
        """The same merges for a fragment that its word goes on after: no end of a word is marked."""
        with open(self.path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        self.inner = models.BPE(model["vocab"], merges)
        return self.inner

    def ids(self, text: str) -> np.ndarray:
        """Token ids of a whole text; the empty text has none. Special tokens in it keep their ids, and part what is around them."""
        if self.pattern is None:
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        if self.cuts is None or not self.cuts.search(text):
            return np.frombuffer(b"".join(self._fragments(text)), np.uint32)
        found, at = [], 0
        for token in self.cuts.finditer(text):
            found += [*self._fragments(text[at:token.start()]), array("I", [self.special[token[0]]]).tobytes()]
            at = token.end()
        return np.frombuffer(b"".join([*found, *self._fragments(text[at:])]), np.uint32)

    def _fragments(self, text: str) -> list[bytes]:
        normal, pattern = self.library.normalizer, self.pattern
        if (normal is None or self.lowers) and _SIMPLE.fullmatch(text):
            text, pattern = text.lower() if normal else text, self.plain
        elif normal is not None:
            text = normal.normalize_str(text)
        known = self.known
        return [known[w] for w in pattern.findall(text)]


class Decoder:
    """Turns ids into the text that the library's decoder makes of them, special tokens included."""

    def __init__(self, path: str):
        library = Tokenizer.from_file(path)
        self.library = library if library.decoder is not None else None
        self.tokens = {i: t for t, i in library.get_vocab(with_added_tokens=True).items()} if self.library is None else {}

    def text(self, ids: np.ndarray) -> str:
        if self.library is not None:
            return self.library.decode(ids.tolist(), skip_special_tokens=False)
        return " ".join([self.tokens[i] for i in ids.tolist()])


@cache
def encoder(path: str) -> FragmentEncoder:
    """The worker's encoder for a vocabulary file, kept with the fragments it remembers."""
    return FragmentEncoder(path)


@cache
def decoder(path: str) -> Decoder:
    """The worker's decoder for a vocabulary file."""
    return Decoder(path)


def with_token_ids(docs: DataFrame, path: str, name: str = "ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of every whole text as an array, replacing a column of that name.

    Null counts as the empty text, which has no ids. ``path`` names a vocabulary file that every
    machine has. With ``decoded``, a column of that name takes the place of ``text`` and has the text that
    the ids decode to; one Python worker then does both, and holds few texts at a time.
    """
    kept = [f for f in docs.schema if f.name not in (name, decoded) and not (decoded and f.name == "text")]
    at, places = docs.columns.index("text"), [docs.columns.index(f.name) for f in kept]
    more = [StructField(name, ArrayType(IntegerType())), *([StructField(decoded, StringType())] if decoded else [])]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, back = encoder(path), decoder(path) if decoded else None
        for batch in batches:
            texts, first = batch.column(at), 0
            ends = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + SLICE_CHARS, "right")))
                ids = [one.ids(t or "") for t in texts.slice(first, last - first).to_pylist()]
                borders = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
                columns = [batch.column(i).slice(first, last - first) for i in places]
                columns.append(pa.ListArray.from_arrays(pa.array(borders), pa.array(np.concatenate(ids).view(np.int32))))
                if back:
                    columns.append(pa.array([back.text(i) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in (*kept, *more)])
                first = last

    return docs.mapInArrow(encode, StructType([*kept, *more]))


def with_decoded_text(encoded: DataFrame, path: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its token ids decode to; a null array decodes to null."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = decoder(path)
        for rows in batches:
            flat, borders = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_numpy()
            known = rows.is_valid().to_pylist()
            yield pa.array([one.text(flat[a:b]) if there else None for a, b, there in zip(borders[:-1], borders[1:], known)],
                           pa.string())

    return encoded.withColumn(name, decode.asNondeterministic()(F.col(ids)))


def encoded_digests(docs: DataFrame, path: str) -> DataFrame:
    """Per document the number of its tokens and digests of its ids and of the text that they decode to."""
    encoded = with_token_ids(docs.select("doc_id", "text"), path, decoded="decoded")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def word_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; see ``encoded_digests``."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    return encoded_digests(docs, word_vocabulary())
