"""Token alignment against a plain version that follows both tokenizers byte by byte."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from listwise.llm import alignment
from listwise.llm.byte_level import byte_letters, byte_level_encoding

TEXTS = ["", None, " ", "one", "one", "a  b\n\n c", "it's 12 x y ẛ̣ 漢字 😀!!", "<|endoftext|> </s> x", "two ▁ words", "\x00\t", "x" * 700,
         "ends with blanks  ", "é ábc"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _plain(texts, paths):
    library, pieces = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    library.encode_special_tokens = True
    letters = {letter: byte for byte, letter in byte_letters().items()}
    rows, counts = [], Counter()
    for text in texts:
        text = text or ""
        a, b = library.encode(" " + text, add_special_tokens=False), pieces.encode(text)
        spelt = [[bytes(letters[c] for c in t) for t in a.tokens],
                 [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces.id_to_piece(b))]]
        if not text or any(b"".join(s) != b" " + text.encode() for s in spelt):
            rows.append(([], [], []))
            continue
        ends = [{end: i for i, end in enumerate(accumulate(map(len, s)), 1)} for s in spelt]
        groups, i, j = [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            groups.append((a.ids[i:ends[0][end]], b[j:ends[1][end]]))
            i, j = ends[0][end], ends[1][end]
        rows.append((a.ids, b, groups))
        counts.update((x[-1], y[-1]) for x, y in groups)
    most = defaultdict(int)
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    out = []
    for a, b, groups in rows:
        n = [counts[x[-1], y[-1]] for x, y in groups]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((len(a), len(b), len(n), len(n), sum(k == most[y[-1]] for k, (_, y) in zip(n, groups)), sum(n),
                    hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return out


def test_alignment(spark, paths, monkeypatch):
    rng = random.Random(3)
    made = [" ".join(rng.choice(["the", "rivers", "stöne", "unhappily", "12345", "b%d" % rng.randrange(99), "\n"]) for _ in range(n)) for n in (5, 80, 400, 3000)]
    texts = TEXTS + made
    docs = spark.createDataFrame([(None if i == 3 else i % 14, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, links int")
    monkeypatch.setattr(alignment, "RANGE_CHARS", 60)  # most texts are cut, some in places without a word start
    monkeypatch.setattr(alignment.text_ranges, "__defaults__", (60, 20))
    want = [(None if i == 3 else i % 14, *row) for i, row in enumerate(_plain(texts, paths))]
    got = [tuple(r) for r in alignment.aligned(docs, *paths).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert alignment.aligned(docs.limit(0), *paths).count() == 0


def test_fragments_join_in_any_bracketing(paths):
    one, text = alignment.Aligner(*paths), "unhappily stönes rolled over 12345 riverbanks " * 3
    a, _, b, _ = one.encoded([text])
    a_ends, b_ends = np.cumsum(one.a.size[a]), np.cumsum(one.b.size[b])
    whole = one.fragment(a, b, a_ends, b_ends)
    for seed in range(30):
        cuts = [0, *sorted(random.Random(seed).sample(range(1, int(a_ends[-1])), 12)), int(a_ends[-1])]
        parts = []
        for x, y in zip(cuts[:-1], cuts[1:]):
            in_a, in_b = ((e > x) & (e <= y) for e in (a_ends, b_ends))
            parts.append(one.fragment(a[in_a], b[in_b], a_ends[in_a], b_ends[in_b]))
        while len(parts) > 1:
            i = random.Random(seed + len(parts)).randrange(len(parts) - 1)
            parts[i:i + 2] = [one.joined(parts[i], parts[i + 1])]
        assert all(np.array_equal(x, y) for x, y in zip(parts[0], whole))


def test_byte_level_ids_equal_the_library(paths):
    library, fast = Tokenizer.from_file(paths[0]), byte_level_encoding(paths[0])
    rng = random.Random(4)
    for _ in range(300):
        text = "".join(rng.choice(["a", "'s", " ", "\n", "é", "漢", "7", "<|endoftext|>", chr(rng.randrange(0x20, 0xD000))]) for _ in range(30))
        assert fast.encode(text, allowed_special="all") == library.encode(text, add_special_tokens=False).ids
    with pytest.raises(ValueError):
        byte_level_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
