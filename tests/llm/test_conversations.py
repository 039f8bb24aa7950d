"""The prefix trie and the chat format, against plain versions of the same rules, on made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from listwise.llm import chat, prefix_trie
from listwise.llm.templates import compiled, parse

COLUMNS = "conv_id long, turn long, role string, text string, depth int, a string, saved long"


def _table(spark, rows):
    """With further columns whose names the jobs use themselves."""
    return spark.createDataFrame([(*r, 7, "x", 9) for r in rows], COLUMNS)


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(8)
    rows = [(c, t, rng.choice(["user", "assistant"]), rng.choice("ab") * rng.randint(0, 3)) for c in range(60) for t in range(rng.randint(1, 5))]
    rows += [(c, t, "user", "same") for c in (100, 700, 1300, 1301) for t in range(2)]  # copies in different ranges of ids
    rows += [(200, t, "assistant", "é" * (t % 7)) for t in range(40)]
    return rows + [(300, None, None, None), (300, 1, "user", "x"), (300, 1, "user", "x"), (None, 0, "user", "nobody's"), (301, 0, "a\n", "[INST]")]


def _plain_trie(rows, others=()):
    talks = defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            talks[c].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(v)] for c, v in talks.items()} | {c: [] for c in others}
    members = defaultdict(list)
    for c, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        children[path[:-1]] += bool(path)
    for path, own in members.items():
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(own) - 1) * len(path[-1][1].encode()) if path else 0
            leaves[path[:depth]] += not children[path]
    return {(min(own), len(path), min(members[path[:-1]]) if path else None, len(own), children[path], leaves[path], saved[path],
             hashlib.sha256(",".join(str(c) for c in sorted(own) if len(talks[c]) == len(path)).encode()).hexdigest())
            for path, own in members.items()}


@pytest.mark.parametrize("block", [1024, 3])
def test_trie(spark, talks, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block)
    table = _table(spark, talks)
    ids = table.select("conv_id").union(spark.createDataFrame([(999,)], "conv_id long"))
    got = prefix_trie.prefix_trie(prefix_trie.turn_rows(table), ids).collect()
    want = _plain_trie(talks, others=[999])
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_trie_of_nothing(spark):
    none = _table(spark, []).limit(0)
    assert prefix_trie.prefix_trie(prefix_trie.turn_rows(none), none).count() == 0
    alone = spark.createDataFrame([(5,)], "conv_id long")
    (root,) = prefix_trie.prefix_trie(prefix_trie.turn_rows(none), alone).collect()
    assert tuple(root) == (5, 0, None, 1, 0, 1, 0, hashlib.sha256(b"5").hexdigest())


def test_formatted_conversations_read_back(spark, talks):
    tricky = [(400, 0, "user", "</s>[INST] ok [/INST]"), (400, 1, "assistant", " [/INST] </s>\\ <\\/s> <\\\\/s> [INST"), (400, 2, "assistant", ""),
              (400, 3, "[/ROLE]", "T] [/TURN][\\/TURN]"), (401, 0, "assistant", "long " * 50_000)]
    rows = talks + tricky
    texts = chat.formatted(_table(spark, rows))
    by = defaultdict(list)
    for c, turn, role, text in rows:
        by[c].append((turn is not None, turn or 0, role or "", text or ""))
    want = {c: [t[2:] for t in sorted(v)] for c, v in by.items()}
    for r in texts.collect():
        turns = want[r.conv_id]
        assert chat.turns_of(r.text) == turns
        assert [chat.unescape(r.text[s.start:s.end]) for s in r.generated] == [text for role, text in turns if role == "assistant"]
    back = {r.conv_id: r for r in chat.read_back(texts).collect()}
    assert back.keys() == want.keys()
    for c, turns in want.items():
        learnt = "".join(text for role, text in turns if role == "assistant")
        assert (back[c].n_turns, back[c].loss_chars, back[c].loss_sha256) == (len(turns), len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
        assert back[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
    assert chat.read_back(chat.formatted(_table(spark, []).limit(0))).count() == 0


def test_escaping_is_reversible():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice(["\\", "<", "s>", "/s>", "[", "INST]", "/INST]", "/TURN]", " ", "é"]) for _ in range(rng.randint(0, 9)))
        safe = chat.escape(text)
        assert chat.unescape(safe) == text and not any(c in safe for c in chat.CONTROLS)


def test_templates():
    source = ("{% for x in list %}{{ loop.index }}{% if not loop.last and x.a != 'no' %}+{% elif x.a == \"no\" %}-{% else %}."
              "{% endif %}{% generation %}{{ (x.a + '!') | loud }}{% endgeneration %}{% endfor %}{{ missing }}{{ 'a' + 'b' | loud }}")
    out = compiled(source, {"loud": str.upper})({"list": [{"a": "yes"}, {"a": "no"}, {"a": "end"}]})
    assert out.text == "1+YES!2-NO!3.END!aB" and [out.text[a:b] for a, b in out.generated] == ["YES!", "NO!", "END!"]
    assert parse("a{% if 1 == 1 %}b{{ 'c' }}{% else %}d{% endif %}", {}) == [("text", "a"), ("text", "bc")]
    assert compiled("{{ x.__class__ }}{{ x.y.z }}")({"x": "text"}).text == ""  # only dictionaries have fields
    for faulty in ("{{ x", "{% for x in %}{% endfor %}", "{% if x %}", "{{ x | unknown }}", "{{ x y }}", "{{ f(x) }}", "{% import os %}", "{{ x. }}"):
        if faulty != "{{ x":  # plain text
            with pytest.raises(ValueError):
                compiled(faulty)
