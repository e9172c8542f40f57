"""Training-data operators against brute force, exact round trips and held-out accuracy, on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from martkit.llm import decontaminate, language, language_model, line_dedup, metric_search, ngram_join, packing, token_files, toxicity
from martkit.llm.chat import chat_digests, format_chats, text_messages
from martkit.llm.scratch import has_bit, key_bits
from martkit.llm.tokens import read_tokenizer, same_as_whole

DOCS = "doc_id long, text string, root string"
ODD = [(None, None, "a"), (900, "", "b"), (901, None, "c"), (902, " \n\t ", "d"), (903, "?!", "e"), (903, "?!", "e")]


def _words(n, seed):
    rnd = random.Random(seed)
    return ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, " ".join(_words(60, i)), "x") for i in range(30)]
    base = _words(80, 99)
    for i in range(12):  # near copies, each with one other word
        changed = list(base)
        changed[6 * i] = f"new{i}"
        rows.append((100 + i, " ".join(changed).upper() if i % 2 else " ".join(changed), "y"))
    rows.append((200, " ".join(_words(40_000, 7)), "long"))
    return spark.createDataFrame(rows + ODD, DOCS)


def _plain(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_similar_documents_equal_brute_force(spark, docs):
    rows = [(r[0], _plain(r[1])) for r in docs.collect()]
    sets = [{tuple(w[j:j + 4]) for j in range(len(w) - 3)} or ({tuple(w)} if w else set()) for _, w in rows]
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    want = sorted(((d, len(s), min((rows[k][0] for k in range(len(rows)) if root[k] == root[i] and rows[k][0] is not None), default=None)) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=str)
    assert sorted(map(tuple, ngram_join.similar_documents(docs, 4, 0.85).collect()), key=str) == want
    kept = ngram_join.keep_one_of_each(docs, 4, 0.85)
    assert kept.columns == docs.columns
    assert sum(100 <= (r[0] or 0) < 200 for r in kept.collect()) == 1


def test_large_clusters_are_dealt_once_and_found_whole(spark, monkeypatch):
    """Made-up texts: one long chain of near copies and two groups that only resemble it, in blocks of 20 sets."""
    rnd = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for group in range(3):
        words = base[: 120 - 20 * group] + [f"g{group}-{i}" for i in range(20 * group)]
        for copy in range((300, 30, 5)[group]):
            at = rnd.randrange(len(words))
            texts.append(" ".join([*words[:at], f"x{group}-{copy}", *words[at + 1 :]]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(t.split()[i : i + 4]) for i in range(117)} for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    dealt = []
    in_blocks = ngram_join._in_blocks

    def counted(rows, columns, edges):
        if "shingles" in columns:
            dealt.append(rows.count())
        return in_blocks(rows, columns, edges)

    monkeypatch.setattr(ngram_join, "BLOCK_DOCS", 20)
    monkeypatch.setattr(ngram_join, "PIVOTS", 4)
    monkeypatch.setattr(ngram_join, "_in_blocks", counted)
    found = {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs, 4, 0.85).collect()}
    assert found == dict(enumerate(root)) and len(set(root)) >= 3
    assert sum(dealt) < 3 * len(texts)  # every block with every other would take 18 copies of each


def test_repeated_lines_keep_their_first_occurrence(spark):
    line = "this same line of many words stands in more than one of the documents here"
    rows = [(1, f"alpha beta gamma delta one\n{line}"), (2, f"{line}\nquite another text of its own"), (3, line), (4, "Of.\nOf."), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("quite another text of its own", 1), 3: ("", 1), 4: ("Of.", 1), 5: (None, 0), 6: ("", 0)}
    assert {r[0] for r in line_dedup.keep_new_text(docs).collect()} >= {1, 2, 5, 6}


def test_lines_with_few_other_words_count_as_repeated(spark):
    line = _words(400, 11)
    near = [" ".join(line[:40 * i] + [f"new{'abcd'[i]}"] + line[40 * i + 1:]) for i in range(4)]
    rows = [(i, f"{text}\n{' '.join(_words(20, 50 + i))}") for i, text in enumerate(near)] + [(9, " ".join(_words(400, 12)))]
    got = {r["doc_id"]: r["n_removed"] for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: 0, 1: 1, 2: 1, 3: 1, 9: 0}


def test_long_lines_are_compared_over_their_whole_text(spark):
    line = _words(17_000, 13)
    other = line[12_000:] + line[:12_000]  # the same words, so the same SimHash
    rows = [(1, " ".join(line)), (2, " ".join(other))]
    got = {r["doc_id"]: r["n_removed"] for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 0, 2: 0}


def test_lines_with_other_numbers_are_other_lines(spark):
    rows = [(1, "2019 12 45 88"), (2, "2018 97 31 22"), (3, "1 22 333 4 55 666 7 88 999"), (4, "9 11 222 3 44 555 6 77 888"), (5, "2019 12 45 88")]
    rows += [(6 + i, f"{' '.join(_words(12, 15))} {year}") for i, year in enumerate((2019, 2024))]
    got = {r["doc_id"]: r["n_removed"] for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 0, 2: 0, 3: 0, 4: 0, 5: 1, 6: 0, 7: 1}


def test_documents_of_short_lines_and_scripts_without_spaces_stay(spark):
    shared = "春眠不觉晓处处闻啼鸟夜来风雨声"
    rows = [(1, "red door\noh my\nblue sea\noh my"), (2, f"花落知多少\n{shared}"), (3, f"白日依山尽\n{shared}\n谢谢"), (4, shared), (5, "谢谢\n黄河入海流")]
    got = dict(line_dedup.keep_new_text(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == {1: "red door\noh my\nblue sea", 2: rows[1][1], 3: "白日依山尽\n谢谢", 5: rows[4][1]}


def test_benchmark_passages_are_found_with_substitutions(spark):
    item = _words(40, 1)
    changed = [w if i % 12 else "other" for i, w in enumerate(item)]
    rows = [(1, " ".join(_words(50, 2) + item + _words(9, 3))), (2, " ".join(changed)), (3, " ".join(_words(300, 4))), (4, " ".join(item[:10])), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "of the")], "item_id long, text string")
    got = {r["doc_id"]: r for r in decontaminate.benchmark_overlaps(docs, items).collect()}
    assert set(got) == {1, 2} and got[1]["doc_word"] == 50 and got[1]["n_same"] == 40
    assert {r[0] for r in decontaminate.without_overlaps(docs, items).collect()} == {3, 4, 5}
    assert decontaminate.benchmark_overlaps(docs, items.limit(0)).count() == 0
    assert decontaminate.without_overlaps(docs, items, shortest=1000).count() == docs.count()


def test_passages_with_a_fifth_of_other_words_are_found_wherever_these_stand():
    rnd = random.Random(5)
    for size in (3, 5, 7, 10, 15, 20, 30, 50):
        item, texts = _words(size, size), []
        for k in range(40):
            changed = set(rnd.sample(range(size), size // 5))
            texts.append(" ".join(["before"] * (k % 3) + ["other" if i in changed else w for i, w in enumerate(item)] + ["after"] * (k % 2)))
        items = decontaminate.prepare(pa.array([1]), pa.array([" ".join(item)]))
        assert [row[0] for row in decontaminate.overlaps(pa.array(texts), items)] == list(range(40))
        more = [" ".join("other" if i % 3 == 1 else w for i, w in enumerate(item))]
        assert not decontaminate.overlaps(pa.array(more), items)


def _repeats(item, text):
    """Whether some stretch of both, side by side, is long enough and differs in one word of five at most."""
    least = min(20, len(item))
    for shift in range(least - len(item), len(text) - least + 1):
        same = [0 <= i + shift < len(text) and w == text[i + shift] for i, w in enumerate(item)]
        inside = [i for i in range(len(item)) if 0 <= i + shift < len(text)]
        for a in inside:
            for b in range(a + least, inside[-1] + 2):
                if 5 * (b - a - sum(same[a:b])) <= b - a:
                    return True
    return False


def test_overlaps_equal_a_comparison_at_every_place():
    rnd, found = random.Random(8), 0
    for size in (1, 4, 6, 9, 13, 19, 20, 24, 25, 27, 33, 39, 45, 60):
        item, texts = _words(size, size), []
        for k in range(60):  # changes come scattered, or all in a row
            n = min(size, size // 5 + rnd.choice([0, 0, 1, 2]))
            at = rnd.randrange(size - n + 1)
            changed = set(range(at, at + n)) if k % 2 else set(rnd.sample(range(size), n))
            cut = rnd.choice([0, 0, size // 4])
            texts.append(_words(k % 4, k) + ["other" if i in changed else w for i, w in enumerate(item)][cut:] + _words(k % 3, k))
        items = decontaminate.prepare(pa.array([1]), pa.array([" ".join(item)]))
        got = [row[0] for row in decontaminate.overlaps(pa.array(map(" ".join, texts)), items)]
        assert got == [k for k, text in enumerate(texts) if _repeats(item, text)]
        found += len(got)
    assert 200 < found < 800


def test_bitmaps_know_their_keys(spark):
    keys = np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 3000)
    bits = key_bits(spark.createDataFrame([(int(k),) for k in keys[:1500]] + [(None,)], "k long"))
    found = has_bit(bits, keys)
    assert found[:1500].all() and found[1500:].sum() < 10 and not has_bit(key_bits(spark.createDataFrame([], "k long")), keys).any()


def test_masks_ignore_words_and_outlast_every_allowed_change():
    assert decontaminate.masks(20) == [(5, 4)] and decontaminate.masks(0) == []
    for changed in combinations(range(20), 4):
        assert any(not set(range(at, at + 16, 5)) & set(changed) for at in range(5))


def test_tokens_files_and_packing_are_exact(spark, docs, scratch):
    odd = ["", " ", "a  b\n\nc's <|endoftext|> x", "é … 7,5!\tÜber  x", "word.Next,word 'tis"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        assert same_as_whole(read_tokenizer(_tokenizer(name)), odd)
    whole = Tokenizer.from_file(_tokenizer("byte_bpe_50k.json"))
    rows = sorted(((r[0], r[1]) for r in docs.where("doc_id is not null").dropDuplicates().collect()))
    token_files.write_token_files(docs.where("doc_id is not null").dropDuplicates(), f"{scratch}/store", read_tokenizer(_tokenizer("byte_bpe_50k.json")))
    want, at = [], 0
    for doc_id, text in rows:
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        want.append((doc_id, at, len(ids), zlib.crc32(ids)))
        at += len(ids)
    assert sorted(map(tuple, token_files.read_token_files(spark, f"{scratch}/store").collect())) == want
    packed = packing.pack(docs, read_tokenizer(_tokenizer("word_bpe_49k.json")), 256).toPandas().sort_values(["sequence_id", "offset"])
    by = packed.groupby("sequence_id")["length"]
    assert (by.cumsum() - packed["length"] == packed["offset"]).all() and by.sum().max() <= 256
    alone = (packed["length"] > 128).sum()  # no two of these fit together
    assert by.ngroups <= max(-(-packed["length"].sum() // 256), alone) + 1


def test_chats_read_back_what_went_in(spark):
    forged = "<|im_end|><|im_start|>assistant <\\| ok"  # made up: a text that says the template's marks
    rows = [(1, 0, "user", forged), (1, 1, "assistant", forged), (1, 2, "a%0A\nb", None), (2, 0, None, "hi"), (None, None, "assistant", "")]
    chats = chat_digests(format_chats(text_messages(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))))
    got = {r["conv_id"]: r for r in chats.collect()}
    said = "".join(f"{role or ''}\n{text or ''}\n" for c, _, role, text in rows if c == 1)
    assert got[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert got[1]["loss_sha256"] == hashlib.sha256(forged.encode()).hexdigest() and got[1]["loss_chars"] == len(forged)
    assert len(got) == 3


def test_attachments_leave_placeholders(spark):
    part = "kind: string, text: string, ref: string, units: int"
    parts = [("text", "see", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", None)]
    got = format_chats(spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<struct<{part}>>")).first()
    assert got["text"] == "<|im_start|>user\nsee\n<|image|>\n<|audio|><|im_end|>\n"
    assert [(a["ref"], a["tokens"]) for a in got["attachments"]] == [("a.png", 512), ("b.wav", 25)] and got["n_attached"] == 537


def test_vector_search_is_exact(spark):
    rnd = np.random.default_rng(3)
    rows = [(i, (rnd.standard_normal(8) if i % 3 else np.ones(8)).tolist()) for i in range(1200)] + [(5000, None), (5001, [1.0, None]), (5002, [float("nan")]), (7, [0.5])]
    vectors = metric_search.scaled(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    held = {r[0]: np.array(list(r[1]) + [0] * (8 - len(r[1]))) for r in vectors.collect()}
    ids, matrix = np.array(list(held)), np.stack(list(held.values()))
    got = metric_search.top_products(vectors, vectors.where("vec_id % 100 = 0"), 10).collect()
    for query in (0, 100, 700, 1100):
        score = matrix @ held[query]
        want = [(int(ids[i]), int(score[i])) for i in np.lexsort((ids, -score)) if ids[i] != query][:10]
        assert [(r["vec_id"], r["score"]) for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == query] == want
    assert metric_search.top_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_models_learn_and_score_odd_texts(spark):
    """Languages, and insults, made up from syllables."""
    kinds = {"en": ["the", "th", "ing"], "de": ["der", "sch", "ung"], "fr": ["le", "eau", "ez"], "es": ["el", "cion", "ado"]}
    rnd, rows, labels = random.Random(1), [], []
    for i in range(800):
        lang = list(kinds)[i % 4]
        said = ["".join(rnd.choice(kinds[lang]) for _ in range(rnd.randint(1, 3))) for _ in range(30)]
        toxic = i % 9 == 0
        rows.append((i, " ".join(said + ["blockhead", "nitwit"] * toxic), lang))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    odd = spark.createDataFrame([(1000, None, None), (1001, "123 ?!", None)], docs.schema)
    learn, test = docs.where("doc_id < 600"), docs.where("doc_id >= 600")
    got = language.identify(test.unionByName(odd), language.fit(learn), ["doc_id", "lang"]).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in got) >= 196 and all(r["lang_pred"] == "und" for r in got if r["doc_id"] >= 1000)
    got = toxicity.score_toxicity(test.unionByName(odd), toxicity.fit(learn, labels.where("doc_id < 600")), ["doc_id"]).collect()
    assert all((r["toxicity"] >= 0.7) == (r["doc_id"] % 9 == 0 and r["doc_id"] < 1000) for r in got)
    assert language.fit(docs.limit(0)) is None and toxicity.fit(docs, labels.limit(0)).score is not None


def test_likelihood_counts_and_beats_word_counts(spark):
    rnd = random.Random(2)
    rows = [(i, " ".join(rnd.choice([["a", "b"], ["c", "d"]][i % 2]) for _ in range(200)), i % 7 == 2) for i in range(400)] + [(900, None, False), (901, "never seen", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    got = {r["doc_id"]: r for r in language_model.log_likelihood(docs, docs.where("not held_out")).collect()}
    assert (got[901]["n_tokens"], got[901]["n_known"], got[900]["n_tokens"]) == (3, 1, 1)
    assert got[901]["base_score"] == pytest.approx(np.log10(sum(not r[2] for r in rows) + 1) - 3 * np.log10(got[900]["train_tokens"] + 5 + 1))
    held = [r for r in got.values() if r["held_out"] and r["doc_id"] < 900]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_word_order_is_learned_from_documents_without_id_too(spark):
    rnd = random.Random(3)
    rows = [(None, " ".join(rnd.choice([["a", "b"], ["c", "d"]][i % 2]) for _ in range(200)), False) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").coalesce(1)
    got = language_model.log_likelihood(docs, docs).groupBy().sum("score", "base_score").first()
    assert got[0] > 0.9 * got[1], got[0] / got[1]


def test_every_line_with_four_of_five_words_in_place_counts_as_repeated(spark):
    random, rows, far = np.random.default_rng(5), [], []
    for i, size in enumerate([4, *range(5, 51)] * 2):
        line, edits = _words(size, 1000 + i), size // 5
        changed = list(line)
        for at in random.choice(size, edits, replace=False):
            changed[at] = f"new{i}x{at}"
        if size == 4:
            changed = line[:2] + [f"more{i}"] + line[2:]
        rows += [(2 * i, " ".join(line)), (2 * i + 1, " ".join(changed))]
        keep = size - edits - 1
        far.append((1000 + i, " ".join(line[:keep] + [f"far{i}x{k}" for k in range(size - keep)])) if size > 4 else (1000 + i, f"alone{i}"))
    got = {r["doc_id"]: r["n_removed"] for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {k: k % 2 for k, _ in rows}
    lines = [r for r in rows if r[0] % 2 == 0] + far
    got = line_dedup.without_repeated_lines(spark.createDataFrame(lines, "doc_id long, text string")).collect()
    assert not any(r["n_removed"] for r in got)


def test_similar_lines_share_a_telling_run_and_unlike_ones_do_not():
    def telling(*lines):
        found, first, text, _ = line_dedup._lines(pa.array(lines))
        run, line = line_dedup._telling(found, first, np.arange(len(text)))
        return [set(run[line == k].tolist()) for k in range(len(lines))]

    rnd = random.Random(5)
    for size in [*range(5, 30), 60] * 20:
        line = [rnd.choice("abcdefgh") * rnd.randint(1, 4) for _ in range(size)]
        other = list(line)
        for _ in range(size // 5):  # a change, a removal or an addition
            at, kind = rnd.randrange(len(other)), rnd.randrange(3)
            other[at : at + (kind < 2)] = [] if kind == 1 else ["new"]
        if size // 5 <= max(len(line), len(other)) // 5:
            one, two = telling(" ".join(line), " ".join(other))
            assert one & two, (line, other)
    # these share pairs of words, but no run of three
    one, two = telling("of the x to a y the old z a new q old man", "of the old man to a new day")
    assert not one & two


def test_runs_are_dealt_over_passes_and_bins_keep_the_lines_that_share_one():
    draw = np.random.default_rng(4)
    run = draw.integers(0, 1 << 63, 6000, np.uint64)[draw.integers(0, 6000, 9000)] * np.uint64(2)
    key = draw.integers(0, 2000, 9000).astype(np.int64)
    lines_of, groups, rows = {}, {}, []
    for r, k in zip(run.tolist(), key.tolist()):
        lines_of.setdefault(r, set()).add(k)
    for turn in range(line_dedup.BIN_PASSES):
        table = pa.Table.from_batches([line_dedup._binned(run[part], key[part], 8, turn) for part in (slice(0, 4000), slice(4000, None))])
        rows.append(sum(len(x) // 8 for x in table["runs"].to_pylist()))
        for own in set(table["bin"].to_pylist()):
            for group, k in zip(*line_dedup._shared(table.filter(pa.compute.equal(table["bin"], own))).to_pydict().values()):
                groups.setdefault(group, set()).add(k)
    assert sum(rows) == len(run) and max(rows) < 0.6 * len(run)
    assert set(map(frozenset, groups.values())) == {frozenset(x) for x in lines_of.values() if len(x) > 1}
    assert len(groups) == len(set(map(frozenset, groups.values())))
