"""Each corpus job on small made-up tables, against plain Python versions of the same rule."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from listwise.llm import bpe, boilerplate, copies, mixing, near_copies, nearest, quality, suffix_tree, token_files, toxicity

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = ["", None, " ", "one", "a  b\n\n c", "it's 12 x y ẛ̣ 漢字 😀!!", "same text here again", "same text here again",
       "<|endoftext|> x", "word " * 5000]


def words(rng, n):
    return " ".join(rng.choice(["the", "river", "stone", "green", "over", "small", "house", "ran", "b%d" % rng.randrange(50)]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = ODD + ["\n".join(["Home | About", words(rng, 40), words(rng, 30)]) for _ in range(60)]
    return [(None if i == 3 else i, t, None, None if i % 9 == 0 else f"s{i % 3}", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_exact_copies(docs, rows, empty):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    got = copies.with_copies(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is not None:
            group = groups[rows[r.doc_id][1] or ""]
            assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
            assert r.text_sha256 == hashlib.sha256((rows[r.doc_id][1] or "").encode()).hexdigest()
    assert copies.with_copies(empty).count() == 0
    left = copies.withdrawn(copies.digest_index(docs), docs.where("doc_id = 6"))
    assert left.count() == len(groups) - 1


def test_cuckoo_index_grows_and_forgets():
    index, digests = copies.CuckooIndex(cells=2), [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(3000)]
    for d in digests:
        assert index.get(d) is None
        index.insert(d, [1, 1])
    assert all(index.delete(d) for d in digests[::2]) and not index.delete(digests[0])
    assert [index.get(d) is not None for d in digests] == [i % 2 == 1 for i in range(3000)]


def test_near_copies(spark, docs, rows, empty):
    rng = random.Random(5)
    base = words(rng, 400)
    texts = [t for _, t, *_ in rows if t] + [base, base.upper(), base + " end", "other " + base]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")

    def plain(text):
        w = text.encode().lower().split()
        s = [b" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        h = [xxh64_intdigest(x, 42) for x in s]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = [plain(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    got = {r.doc_id: r for r in near_copies.with_groups(table).collect()}
    assert [got[i].component_id for i in range(len(texts))] == component
    assert [got[i].fingerprint & (2**64 - 1) for i in range(len(texts))] == prints
    assert near_copies.with_groups(docs).count() == len(rows) and near_copies.with_groups(empty).count() == 0


def test_links_at_every_distance(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(63) for _ in range(40)]
    numbers = sorted({x ^ sum(1 << b for b in rng.sample(range(63), n)) for x in base for n in range(5)})
    table = spark.createDataFrame([(x,) for x in numbers], "fingerprint long")
    found = {(min(r), max(r)) for r in near_copies.links(table).collect()}
    assert found == {(a, b) for a in numbers for b in numbers if a < b and (a ^ b).bit_count() <= 3}


def test_boilerplate_lines(docs, rows, empty):
    got = {r.doc_id: r for r in boilerplate.without_boilerplate(docs, dropped="dropped").collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows[10:]:
        assert got[i].text == text.removeprefix("Home | About\n") and got[i].dropped == 1
    assert got[1].text is None and got[4].text == rows[4][1]
    assert boilerplate.without_boilerplate(empty).count() == 0


def test_boilerplate_of_large_sources(spark):
    """Made-up pages of one source: a line on 3 % of them goes; rarer lines and those of a copied page stay."""
    texts = [f"own {i}\nshared by few {i // 8}" + "\nAll rights reserved" * (i % 33 == 0) for i in range(2000)] + ["copied\npage"] * 100
    pages = spark.createDataFrame([(i, t, None, "large", None) for i, t in enumerate(texts)], COLUMNS)
    got = {r.doc_id: r.text for r in boilerplate.without_boilerplate(pages).collect()}
    assert got == {i: t.removesuffix("\nAll rights reserved") for i, t in enumerate(texts)}


def test_mix(docs, rows, empty):
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len((text or "").encode().split())
    got = mixing.words_taken(docs).collect()
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    due = dict(zip(order, mixing.targets([sizes[s] for s in order])))
    assert len(got) == len(rows) and abs(sum(due.values()) - sum(sizes.values())) < 1e-6
    taken = Counter()
    for r in got:
        assert r.taken <= 3 * r.size
        if r.doc_id is not None:
            source = rows[r.doc_id][3]
            assert r.size == len((rows[r.doc_id][1] or "").encode().split()) and abs(r.target - due[source]) < 1e-6
        taken[r.source_size] += r.taken
    for s in order:
        assert abs(taken[sizes[s]] - due[s]) <= 3 * mixing.BLOCK_WORDS
    parts = mixing.mixed(docs)
    assert parts.columns == docs.columns
    assert sum(len((r.text or "").encode().split()) for r in parts.collect()) == sum(taken.values())
    assert mixing.words_taken(empty).count() == mixing.mixed(empty).count() == 0
    assert mixing.targets([10, 1000, 10]) == [30, 960, 30]


def test_targets_are_one_level_under_their_limits():
    """However often an excess is shared out again, each source ends at its weight times one level, or at its limit."""
    rng = random.Random(8)
    for _ in range(200):
        sizes = [rng.choice([0, 1, rng.randrange(100), rng.randrange(10 ** 6)]) for _ in range(rng.randrange(1, 12))]
        low, high = 0.0, 3.0 * sum(sizes) + 1
        for _ in range(200):
            level = (low + high) / 2
            due = [min(3 * size, level * (i % 3 + 1)) for i, size in enumerate(sizes)]
            low, high = (level, high) if sum(due) < sum(sizes) else (low, level)
        assert mixing.targets(sizes) == pytest.approx(due, rel=1e-6, abs=1e-6)


def test_permutations_are_complete():
    for n in (1, 2, 5, 64, 1000):
        for key in (0, 7):
            assert sorted(mixing._permuted(np.arange(n), n, np.full(n, key, np.uint64))) == list(range(n))


def test_encoding_equals_the_library(docs, rows, empty):
    path = bpe.word_vocabulary()
    library = Tokenizer.from_file(path)
    got = bpe.with_decoded_text(bpe.with_token_ids(docs, path), path).collect()
    for r in got:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)
    both = bpe.with_token_ids(docs, path, decoded="decoded").collect()
    assert [(r.doc_id, r.ids, r.decoded) for r in both] == [(r.doc_id, r.ids, r.decoded) for r in got]
    assert bpe.encoded_digests(empty, path).count() == 0


def test_special_tokens_part_a_text():
    path = bpe.word_vocabulary()
    one, library = bpe.FragmentEncoder(path), Tokenizer.from_file(path)
    for text in ("a<|endoftext|>B c<|startoftext|><|endoftext|>", "<|ENDOFTEXT|> é<|endoftext|>ﬁ x", "<|endoftext|>"):
        assert one.ids(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_files(spark, docs, rows, empty, scratch):
    path = token_files.byte_vocabulary()
    token_files.write_token_files(docs, f"{scratch}/ids", path, end_id=2, parts=3)
    got = sorted(token_files.read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: r.start)
    library, start = Tokenizer.from_file(path), 0
    assert [r.doc_id for r in got] == [None] + [i for i, *_ in rows if i is not None]
    for r in got:
        text = rows[3 if r.doc_id is None else r.doc_id][1] or ""
        assert r.start == start and r.ids == library.encode(text, add_special_tokens=False).ids + [2]
        start += len(r.ids)
    token_files.write_token_files(empty, f"{scratch}/none", path, end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_blocks_are_exact_and_notice_damage():
    rng = np.random.default_rng(0)
    for n in (0, 1, 63, 5000):
        for alphabet in (3, 50_000):
            ids = rng.integers(0, alphabet, n).astype(np.uint32)
            assert (token_files.decompress(token_files.compress(ids, alphabet)) == ids).all()
    block = bytearray(token_files.compress(np.arange(5000, dtype=np.uint32) % 50, 60))
    block[-9] ^= 1
    with pytest.raises(ValueError):
        token_files.decompress(bytes(block))


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    for n, width in ((900, 12), (7, 1), (1, 3)):
        made = np.round(rng.normal(size=(n, width)), 1)
        made[n // 2] = made[0]
        table = [(i, v.tolist()) for i, v in enumerate(made)] + [(n, None), (n + 1, [None] * width), (n + 2, [float("nan")] * width)]
        vectors = nearest.whole_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>"))
        whole = np.floor(made.astype(np.float32).astype(np.float64) * 1024).astype(np.int64)
        got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest.top_k(vectors, vectors.where("vec_id % 100 = 0")).collect()}
        want = {(q, k): (i, -s) for q in range(0, n, 100)
                for k, (s, i) in enumerate(sorted((-int(whole[q] @ whole[i]), i) for i in range(n) if i != q)[:10], 1)}
        assert got == want


def test_queries_are_dealt_to_tasks(spark, monkeypatch):
    for name, value in (("PART_ROWS", 200), ("QUERY_ROWS", 10), ("TASK_BLOCKS", 3)):
        monkeypatch.setattr(nearest, name, value)
    made = np.random.default_rng(5).integers(-50, 50, (600, 4))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, v array<long>")
    queries = vectors.where("vec_id % 3 = 0")
    _, meeting = nearest.meetings(vectors, queries)
    tasks = meeting.groupBy("part", "team").agg({"block": "count"}).collect()
    assert len(tasks) == 3 * 7 and max(r[2] for r in tasks) <= 3
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest.top_k(vectors, queries, 4).collect()}
    assert got == {(q, k): (i, -s) for q in range(0, 600, 3)
                   for k, (s, i) in enumerate(sorted((-int(made[q] @ made[i]), i) for i in range(600) if i != q)[:4], 1)}


def test_classifiers_learn(spark, empty):
    rng = random.Random(4)
    made, marks = [], []
    for i in range(600):  # made-up texts: every third is shouted, every fourth has a made-up insult with a new ending
        text = words(rng, 60)
        if i % 3 == 0:
            text = " ".join(w.upper() + "!!" for w in text.split())
        if i % 4 == 0:
            text = " ".join(w if rng.random() > 0.1 else "gronkel" + rng.choice("abcdefgh") for w in text.split())
        made.append((i, text, None, None, None))
        marks.append((i, int(i % 3 != 0), int(i % 4 == 0)))
    docs = spark.createDataFrame(made + [(9000, None, None, None, None), (None, "", None, None, None)], COLUMNS)
    labels = spark.createDataFrame(marks + [(None, 1, 1), (9001, None, None)], "doc_id long, quality int, toxic int")
    for job, add, mark in ((quality, quality.with_quality, 1), (toxicity, toxicity.with_toxicity, 2)):
        got = add(docs, job.train(docs, labels)).where(job.learning.held_out()).toPandas()
        right = [(r.score >= 0.5) == bool(marks[int(r.doc_id)][mark]) for r in got.itertuples() if r.doc_id < 600]
        assert len(right) > 80 and np.mean(right) > 0.9
        assert add(empty, job.train(empty, labels)).count() == 0
        assert {r.score for r in add(docs, job.train(docs, labels.limit(0))).collect()} == {0.5}


def test_language_model(docs, rows, empty):
    got = {r.doc_id: r for r in suffix_tree.scored(docs, docs.where("doc_id % 2 = 0")).collect()}
    counts = Counter()
    for i, text, *_ in rows:
        if i is not None and i % 2 == 0:
            counts.update([*(text or "").encode().lower().split(), None])
    n = sum(counts.values())
    for i, text, *_ in rows:
        tokens = [*(text or "").encode().lower().split(), None]
        base = sum(np.log10((counts[t] + 0.1) / (n + 0.1 * (len(counts) + 1))) for t in tokens)
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), n)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert suffix_tree.scored(docs, empty).count() == len(rows) and suffix_tree.scored(empty, docs).count() == 0


def _plain_suffix_scores(training, asked):
    """The suffix tree's rule with a dictionary of every context, and no tree."""
    def steps(text):
        data = b"\n" + b" ".join((text or "").encode().lower().split()) + b"\n"
        return [(data[max(0, i - suffix_tree.DEPTH):i], data[i]) for i in range(1, len(data))]

    seen = defaultdict(Counter)
    for text in training:
        for context, byte in steps(text):
            for depth in range(len(context) + 1):
                seen[context[len(context) - depth:]][byte] += 1
    total = {c: sum(n.values()) for c, n in seen.items()}

    def tells(context):
        wider = context[1:]
        gain = sum(n * np.log(n / total[context] * total[wider] / seen[wider][b]) for b, n in seen[context].items())
        return total[context] >= suffix_tree.LEAST_COUNT and gain >= suffix_tree.DIVERGENCE

    retained = {c for c in list(total) if c and tells(c)}

    def chance(context, byte):
        if not context:
            return (seen[b""][byte] + 0.5) / (total[b""] + 128)
        wider = chance(context[1:], byte)
        if context not in retained:
            return wider
        return (seen[context][byte] + suffix_tree.SMOOTHING * wider) / (total[context] + suffix_tree.SMOOTHING)

    assert {len(c) for c in retained} >= {1, 2, 3, 5}
    return [sum(np.log10(chance(*step)) for step in steps(text)) for text in asked]


def test_model_scores_equal_the_plain_rule(spark, rows):
    """Also where a byte depends on the one five places before it: what follows "abcd" in these made-up words."""
    training = [text for _, text, *_ in rows[::2]] + ["xabcdy zabcdw " * 40]
    asked = [text for _, text, *_ in rows] + ["xabcdy", "zabcdy", "abcdw"]
    table = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in suffix_tree.scored(table, spark.createDataFrame([(t,) for t in training], "text string")).collect()}
    assert [got[i] for i in range(len(asked))] == pytest.approx(_plain_suffix_scores(training, asked), rel=1e-4)


def test_packed_counts_are_exact_and_small(spark, monkeypatch):
    """Also where a task counts its texts bit by bit, and the counts of a part meet in several steps."""
    monkeypatch.setattr(suffix_tree, "SORTED_KEYS", 50_000)
    monkeypatch.setattr(suffix_tree, "TASK_KEYS", 10)
    rng = random.Random(8)
    texts = [None, "", "A  b\nc", *(" ".join("%x" % rng.randrange(1 << 20) for _ in range(300)) for _ in range(300))]
    seen, tokens = Counter(), Counter()
    for text in texts:
        own = (text or "").encode().lower().split()
        tokens.update(own)
        data = b"\n" + b" ".join(own) + b"\n"
        for i in range(1, len(data)):
            context = data[max(0, i - suffix_tree.DEPTH):i][::-1].ljust(suffix_tree.DEPTH, b"\0")
            seen[int.from_bytes(context + data[i:i + 1], "big", signed=True)] += 1
    counts = suffix_tree.corpus_counts(spark.createDataFrame([(t,) for t in texts], "text string")).toPandas()
    kept = spark.createDataFrame(counts)
    assert {r.key: r.n for r in suffix_tree.key_counts(kept.where("kind = 0")).collect()} == seen
    assert sorted(r.n for r in suffix_tree.key_counts(kept.where("kind = 1")).collect()) == sorted(tokens.values())
    windows = counts[counts["kind"] == 0]
    assert windows["size"].sum() == len(seen) > 100_000
    assert (windows["keys"].str.len() + windows["times"].str.len()).sum() < 8 * len(seen)  # a plain row takes 16 bytes


def test_suffix_tree_is_a_distribution(spark):
    texts = spark.createDataFrame([("abab cab",), ("ab abc",), ("b",)] * 40, "text string")
    counts = suffix_tree.corpus_counts(texts)
    root, short, longer = suffix_tree.grow(counts, counts.count())
    entries = pd.concat([short, longer.toPandas()])
    tree = suffix_tree.SuffixTree.of(root, entries)
    contexts = np.unique(np.append(entries["key"].to_numpy().view(np.uint64) >> np.uint64(8), np.uint64(0))) << np.uint64(8)
    assert len(contexts) > 3 and (contexts << np.uint64(16)).any()
    for context in contexts:
        assert np.sum(10.0 ** tree.key_scores(context + np.arange(256, dtype=np.uint64))) == pytest.approx(1, abs=1e-5)


def test_rare_contexts_count_in_large_corpora(spark, monkeypatch):
    """Made-up texts: a word seen 30 times among eight million bytes is still learnt, and parts of the tree add up."""
    rng = random.Random(6)
    plain = spark.createDataFrame([(words(rng, 400),) for _ in range(50)], "text string")
    large = plain.crossJoin(spark.range(80)).select("text").union(spark.createDataFrame([("qxzvkjy",)] * 30, "text string"))
    asked = spark.createDataFrame([(1, "qxzvkjy"), (2, "the river qxzvkjy"), (3, "never seen"), (4, None)], "doc_id long, text string")
    whole = {r.doc_id: r.score for r in suffix_tree.scored(asked, large).collect()}
    assert whole[1] > -8  # the first byte is rare, and the others follow from it
    monkeypatch.setattr(suffix_tree, "PART_ENTRIES", 50)
    assert {r.doc_id: r.score for r in suffix_tree.scored(asked, large).collect()} == pytest.approx(whole)


def test_pipeline(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = corpus_pipeline.run(spark, folder)
    assert found.count() > 0 and found.where("n_tokens IS NULL").count() == 0


def test_stages_keep_columns_and_rows_apart(spark, scratch):
    """Made-up documents, stored twice and partly without ids, with further columns named like those that the stages use."""
    rng = random.Random(9)
    names = ["size", "start", "block", "part", "source_no", "shard", "row", "keys", "site", "_keys", "_site", "_clean", "_quality", "score", "ids", "doc", "id",
             "fingerprint", "component_id", "text_sha256"]
    rows = [(None if i % 10 == 0 else i, "\n".join(["Home | About", words(rng, 40)]) if i else None, None, f"s{i % 2}", 0, *[f"{n}{i}" for n in names])
            for i in range(60)] * 2
    table = spark.createDataFrame(rows, COLUMNS + "".join(f", {n} string" for n in names))
    spark.createDataFrame([(i, i % 4 != 0, False) for i in range(60)], "doc_id long, quality boolean, toxic boolean").selectExpr(
        "doc_id", "int(quality) quality", "int(toxic) toxic").write.parquet(f"{scratch}/labels.parquet")
    of = {r[1]: r[5:] for r in rows}
    for docs in (table, table.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, docs, scratch)
            assert found.columns == docs.columns, name
            kept = found.collect()
            assert bool(kept) == bool(docs.take(1)), name
            for r in kept:
                assert len({v.removeprefix(n) for n, v in zip(names, r[5:])}) == 1, name
            if name == "near_copies" and kept:
                assert len(kept) == 60 and {r.text for r in kept} == of.keys()
        assert corpus_pipeline.STAGES[-1][1](spark, docs, scratch).count() == docs.count()


def test_pipeline_decides_as_its_stages_do(spark, data_root):
    """Every stage's decision, taken again by a plain rule over what the stage was given."""
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.good_documents(spark, docs, folder)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    kept = {r.doc_id for r in good.collect()}
    right = [(i in kept) == bool(label) for i, label in labels.items() if label is not None]
    assert np.mean(right) > 0.95

    own = {r.doc_id: r.text for r in corpus_pipeline.own_lines(spark, good, folder).collect()}
    pages, lines = defaultdict(set), defaultdict(Counter)
    for r in good.collect():
        pages[r.source].add(r.text)
    for source, texts in pages.items():
        lines[source].update(line.strip(" ") for t in texts for line in {x.strip(" ") for x in t.split("\n")} - {""})
    for r in good.collect():
        often = {x for x, n in lines[r.source].items() if n >= boilerplate.LEAST_PAGES and n > boilerplate.MOST_SHARE * len(pages[r.source])}
        assert own[r.doc_id] == "\n".join(x for x in r.text.split("\n") if x.strip(" ") not in often)

    single = corpus_pipeline.single_copies(spark, docs, folder).collect()
    prints = {r.doc_id: near_copies.fingerprint(r.text) for r in docs.collect()}
    left = [prints[r.doc_id] for r in single]
    assert all((a ^ b).bit_count() > 3 for i, a in enumerate(left) for b in left[:i])
    assert all(any((p ^ q).bit_count() <= 3 for q in left) for p in prints.values())
