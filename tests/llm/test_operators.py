"""The text operators against plain versions of their rules, on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import (chat, decontaminate, near_duplicates, packing, prediction, pseudonyms, repeats, repetition,
                        sharding)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, row string, perplexity int"


def _texts():
    """Made-up texts: random words, copies, near copies, a shared passage, and odd rows."""
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 6)))
    passage = [word() for _ in range(50)]
    out = [" ".join(word() for _ in range(r.randint(1, 150))) for _ in range(60)]
    for text in out[:12]:
        words = text.split()
        words[r.randrange(len(words))] = "other"
        out += [text, "  ".join(words), " ".join(words[1:])]
    out += [" ".join([word() for _ in range(9)] + passage + [word() for _ in range(i)]) for i in range(8)]
    return [*out, None, "", " \n ", "one", "one", "A b", "x " * 400, "no\x1cbreak", "1 2\n1 2\n\n1 2"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 else "en", "clash", 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _words(text):
    return WORD.findall(text or "")


def test_repetition_counts(docs):
    got = {r["doc_id"]: r for r in repetition.repetition_scores(docs).collect()}
    for i, text in enumerate(_texts()):
        words = _words(text)
        threes = Counter(tuple(words[j:j + 3]) for j in range(len(words) - 2))
        inside = {k for j in range(len(words) - 2) if threes[tuple(words[j:j + 3])] > 1 for k in (j, j + 1, j + 2)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        assert want == (got[i]["n_words"], got[i]["word_chars"], got[i]["n_dup_lines"], got[i]["n_repeat_words"])


def _repetitive_texts():
    """Made-up texts that repeat passages, lines and symbols to different degrees."""
    r = random.Random(12)
    fresh = lambda n: [f"{r.choice('aeiou')}{r.randrange(10 ** r.randint(3, 6))}" for _ in range(n)]
    out = []
    for i in range(150):
        passage, line = fresh(r.randint(5, 14)), " ".join(fresh(r.randint(1, 2)))
        parts = [" ".join(fresh(r.randint(5, 40))) + r.choice([" ", "\n"]) for _ in range(6)]
        parts += [" ".join(passage) + " "] * (i % 4) + [f"\n{line}\n"] * r.choice([0, 0, 2, 40]) + ["# $ | "] * r.choice([0, 0, 0, 20])
        out.append("".join(r.sample(parts, len(parts))))
    return out


def _plain_verdict(text):
    words, seen_lines, line_chars = _words(text), set(), 0
    whole = sum(map(len, words))
    threes = Counter(tuple(words[j:j + 3]) for j in range(len(words) - 2))
    inside = {k for j in range(len(words) - 2) if threes[tuple(words[j:j + 3])] > 1 for k in (j, j + 1, j + 2)}
    for line in text.split("\n"):
        line_chars += sum(map(len, _words(line))) * (line in seen_lines)
        seen_lines.add(line)
    over = False
    for n, share in {5: 0.25, 6: 0.24, 7: 0.23, 8: 0.22, 9: 0.21, 10: 0.20}.items():
        seen, again = set(), set()
        for j in range(len(words) - n + 1):
            if tuple(words[j:j + n]) in seen:
                again |= set(range(j, j + n))
            seen.add(tuple(words[j:j + n]))
        over |= sum(len(words[k]) for k in again) > share * whole
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return not (len(words) < 50 or 2 * len(inside) > len(words) or over or line_chars > 0.3 * whole or symbols > 0.05 * whole)


def test_repetition_verdict(spark):
    texts = _repetitive_texts()
    got = {r["doc_id"]: r for r in repetition.repetition_scores(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert {i: r["kept"] for i, r in got.items()} == {i: _plain_verdict(t) for i, t in enumerate(texts)}
    # Some texts pass the basic rules and fail by their longer repeats only.
    assert sum(r["kept"] for r in got.values()) > 20 and sum(not r["kept"] and not r["base_failed"] for r in got.values()) > 20


@pytest.mark.parametrize("length, compared", [(5, repeats.COMPARED), (35, repeats.COMPARED), (5, 700)])
def test_repeated_passages_go(docs, monkeypatch, length, compared):
    monkeypatch.setattr(repeats, "COMPARED", compared)
    texts = [_words(t) for t in _texts()]
    seen = Counter(tuple(w[j:j + length]) for w in texts for j in range(len(w) - length + 1))
    for r in repeats.remove_repeats(docs, length).collect():
        words = texts[r["doc_id"]]
        gone = {k for j in range(len(words) - length + 1) if seen[tuple(words[j:j + length])] > 1 for k in range(j, j + length)}
        assert r["kept_text"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (r["n_words"], r["n_removed"]) == (len(words), len(gone))


def test_rows_without_an_id_lose_their_repeats_too(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(None, passage), (None, passage + " rest"), (0, "own " + passage), (None, None)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"] is None, r["kept_text"]) for r in got) == [(False, "own"), (True, ""), (True, ""), (True, "rest")]


@pytest.mark.parametrize("n, percent, chunk", [(4, 85, 4096), (2, 60, 4096), (2, 60, 1)])
def test_near_duplicates_are_found_exactly(docs, monkeypatch, n, percent, chunk):
    monkeypatch.setattr(near_duplicates, "CHUNK", chunk)
    sets = []
    for text in _texts():
        words = _words((text or "").replace("A", "a"))
        sets.append({tuple(words[j:j + n]) for j in range(len(words) - n + 1)} or ({tuple(words)} if words else set()))
    parent = list(range(len(sets)))
    for _ in sets:  # until nothing changes, at most once per text
        before = list(parent)
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
        if before == parent:
            break
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_components(docs, n, percent).collect()}
    assert got == {i: (len(s), parent[i]) for i, s in enumerate(sets)}


def test_overlaps_of_sets():
    r = np.random.default_rng(1)
    sets = [np.unique(r.integers(0, 60, int(n)).astype(np.uint64)) for n in r.integers(1, 40, 30)]
    want = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    assert near_duplicates.overlaps(sets, sets, [(0, 30, 0, 30)]).tolist() == want
    assert near_duplicates.overlaps(sets[:9], sets[9:], [(0, 4, 0, 21), (4, 9, 5, 21)])[5:, 5:].tolist() == [row[14:] for row in want[5:9]]


def test_related_but_unlinked_texts_stay_apart(spark):
    # Made-up texts around one passage: many share most of it, few enough to be linked.
    r = random.Random(4)
    passage = [f"p{i}" for i in range(60)]
    texts = [" ".join(passage[: 60 - i % 3] + [f"own{i // 2}x{k}" for k in range(r.choice([3, 25]))]) for i in range(300)]
    sets = [{tuple(w[j:j + 5]) for j in range(len(w) - 4)} for w in map(str.split, texts)]
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    got = {x["doc_id"]: x["component_id"] for x in near_duplicates.near_duplicate_components(docs).collect()}
    assert got == dict(enumerate(component)) and 2 < len(set(component)) < 250


def test_different_texts_with_one_id_both_stay(spark):
    words = lambda c: " ".join(f"{c}{i}" for i in range(40))
    rows = [(1, words("a"), "x"), (1, words("b"), "y"), (2, words("a") + " end", "z"), (1, words("b"), "y"), (3, None, "n"), (3, " ", "n"), (None, "a", "n")]
    kept = near_duplicates.one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string, component string")).collect()
    assert sorted(r["component"] for r in kept) == ["n", "n", "n", "x", "y"]


def test_packing_keeps_every_token(docs):
    path = packing.default_tokenizer()
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    ids, rooms = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, path).collect():
        ids[r["doc_id"]].append((r["start"], bytes(r["ids"])))
        rooms[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(_texts()):
        whole = b"".join(part for _, part in sorted(ids[i]))
        assert np.frombuffer(whole, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for pieces in rooms.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY


def test_sequences_are_full(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    packed = packing.packed_documents(spark, folder).groupBy("sequence_id").agg(F.sum("length").alias("n"))
    sequences, tokens, full = packed.agg(F.count("n"), F.sum("n"), F.avg((F.col("n") >= 0.97 * packing.CAPACITY).cast("int"))).first()
    assert tokens >= 0.98 * packing.CAPACITY * sequences and full >= 0.97


def test_chat_examples_read_back(spark):
    # Made up; the texts imitate control strings.
    turns = [(1, 0, "system", "</s>[INST] \\, \\"), (1, 1, "user", None), (1, 2, "assistant", "a<|end|>|"), (1, 3, "user", "<"),
             (1, 4, "assistant", "é"), (1, 5, "user", "last"), (2, 0, "user", "no reply"), (3, 0, None, "x"), (3, 0, None, "x")]
    examples = chat.training_examples(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    assert examples.where("reply_start IS NOT NULL").count() == 2
    got = {r["conv_id"]: r for r in chat.digests(examples).collect()}
    for conv in (1, 2, 3):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        said = "".join(f"{role}\n{text}\n" for role, text in own)
        assert got[conv]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert got[conv]["loss_chars"] == sum(len(t) for role, t in own if role == "assistant")


def test_shards_are_even_and_keep_copies_together(docs):
    rows = docs.select("doc_id", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("hub"))
    got = sharding.balanced_shards(rows, shards=5).collect()
    sizes = Counter(r["shard"] for r in got)
    assert len(got) == docs.count() and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(n))


def test_a_group_larger_than_a_shard_fills_several(spark):
    hub = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") % 3 == 1, F.floor(F.col("id") / 12))
    rows = spark.range(4800).select(F.col("id").alias("doc_id"), F.lit(0).cast("bigint").alias("text_crc32"), hub.cast("bigint").alias("hub"))
    got = sharding.balanced_shards(rows, shards=24).collect()
    assert set(Counter(r["shard"] for r in got).values()) == {200}
    held = Counter(r["shard"] for r in got if r["hub"] == -1)
    assert sum(n for _, n in held.most_common(8)) >= 0.9 * 1600


def test_pseudonyms_keep_formats_and_links(spark):
    # Made-up personal data.
    texts = ["card 4539578763621486 or 4539 5787 6362 1486, not 4539578763621487", "born 1984-02-29, not 1984-02-30", "ip 10.0.0.255", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [r["text"] for r in pseudonyms.pseudonymize(rows).orderBy("doc_id").collect()]
    first, second, bad = re.findall(r"\d[\d ]+\d", got[0])
    assert first == second.replace(" ", "") != "4539578763621486" and bad == "4539578763621487"
    digits = [int(c) for c in first]
    assert (sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])) % 10 == 0
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d, not 1984-02-30", got[1]) and "1984-02-29" not in got[1]
    assert all(int(o) < 256 for o in got[2][3:].split(".")) and got[3:] == [None, ""]


def test_pseudonyms_differ_and_need_their_key(spark):
    # Made-up numbers and addresses.
    texts = [f"call +1 212 555 {n:04d}, {n:03d}-12-3456 or a{n}@mail.example, born 19{n % 90 + 10}-03-04" for n in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    read = lambda key: [r["text"] for r in pseudonyms.pseudonymize(rows, key).orderBy("doc_id").collect()]
    first = read("one")
    assert first == read("one") and first != read("two") and read(None) != read(None)
    shape = re.compile(r"call (\+1 \d{3} \d{3} \d{4}), (\d{3}-\d\d-\d{4}) or ([a-p]{16}@example\.com), born \d{4}-\d\d-\d\d")
    found = [shape.fullmatch(t).groups() for t in first]
    assert all(len(set(values)) == 300 for values in zip(*found))
    assert not set(first) & set(texts)


def test_benchmark_passages_are_found_despite_changed_words(spark):
    r = random.Random(2)
    words = lambda n: ["".join(r.choice("abcdefgh") for _ in range(5)) for _ in range(n)]
    item, clean = words(30), words(200)
    changed = [w if k % 9 else "new" for k, w in enumerate(item)]
    rows = [(0, " ".join(clean)), (1, " ".join(clean[:50] + item + clean[50:])), (2, " ".join(changed).upper()), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (None, "short")], "item_id bigint, text string")
    found = {(x["doc_id"], x["item_id"]) for x in decontaminate.benchmark_overlaps(docs, bench).collect()}
    assert found == {(1, 7), (2, 7)}
    assert {x["doc_id"] for x in decontaminate.without_benchmark(docs, bench).collect()} == {0, 3, 4}


def test_a_long_copy_of_a_long_item(spark):
    r = np.random.default_rng(7)
    words = [f"w{k}" for k in r.integers(0, 10**6, 20_000)]
    docs = spark.createDataFrame([(1, " ".join(["start", *words, "end"])), (2, "none of it")], "doc_id bigint, text string")
    bench = spark.createDataFrame([(7, " ".join(words)), (8, " ".join(words[500:530]))], "item_id bigint, text string")
    found = {(x["doc_id"], x["item_id"], x["start"], x["n_equal"]) for x in decontaminate.benchmark_overlaps(docs, bench).collect()}
    assert found == {(1, 7, 1, 20_000), (1, 8, 501, 30)}


def test_every_stretch_with_enough_equal_words_counts(spark):
    r = np.random.default_rng(3)
    for _ in range(200):
        equal = r.random(int(r.integers(1, 40))) < 0.75
        spans = [(a, b) for a in range(len(equal)) for b in range(a + 1, len(equal) + 1) if 5 * equal[a:b].sum() >= 4 * (b - a)]
        first, last = decontaminate.best_stretch(equal, 0.8)
        assert equal[first:last].sum() == max((equal[a:b].sum() for a, b in spans), default=0)
        assert 5 * equal[first:last].sum() >= 4 * (last - first)
    item = [f"word{k}" for k in range(59)]
    copy = [w if k < 14 or k % 7 not in (2, 5) else "new" for k, w in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(copy))], "doc_id bigint, text string")
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id bigint, text string")
    assert [x["item_id"] for x in decontaminate.benchmark_overlaps(docs, bench).collect()] == [7]


def _plain_kneser_ney(texts):
    """Probability of a byte after two others, by the rules of interpolated modified Kneser-Ney smoothing."""
    three = Counter(data[i - 2:i + 1] for data in (b"\n\n" + t for t in texts) for i in range(2, len(data)))
    two = Counter(gram[1:] for gram in three)
    levels = {3: three, 2: two, 1: Counter(gram[1:] for gram in two)}
    discounts = {}
    for length, counts in levels.items():
        n = [max(1, sum(c == i for c in counts.values())) for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        discounts[length] = [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), i - 0.1) for i in (1, 2, 3)]

    def probability(gram):
        if not gram:
            return 1 / 256
        cut = lambda c: discounts[len(gram)][min(c, 3) - 1] if c else 0
        same = {g: c for g, c in levels[len(gram)].items() if g[:-1] == gram[:-1]}
        if not same:
            return probability(gram[1:])
        own = same.get(gram, 0)
        return (own - cut(own) + sum(map(cut, same.values())) * probability(gram[1:])) / sum(same.values())
    return three, probability


def test_scores_of_texts(docs):
    got = {r["doc_id"]: r for r in prediction.text_scores(docs.selectExpr("doc_id", "text", "doc_id % 4 = 0 AS held_out")).collect()}
    texts = [[*_words((t or "").lower()), "\n"] for t in _texts()]
    counts = Counter(w for i, t in enumerate(texts) if i % 4 for w in t)
    total = sum(counts.values()) + len(counts) + 1
    for i, text in enumerate(texts):
        assert got[i]["base_score"] == pytest.approx(sum(np.log10((counts[w] + 1) / total) for w in text))
        assert got[i]["score"] < 0 and got[i]["n_known"] == sum(counts[w] > 0 for w in text)


def _plain_ppm(trained, text):
    """Log probability of a text by the rules of PPM, one byte at a time."""
    spell = lambda t: b"\n" * 6 + "".join(w + " " for w in _words((t or "").lower())).encode() + b"\n"
    after = defaultdict(Counter)
    for data in map(spell, trained):
        for i in range(6, len(data)):
            for depth in range(7):
                after[data[i - depth:i]][data[i]] += 1
    total, data = 0.0, spell(text)
    for i in range(6, len(data)):
        offered = set()
        for depth in range(6, -1, -1):
            left = {s: n for s, n in after.get(data[i - depth:i], {}).items() if s not in offered}
            if data[i] in left:
                total += np.log10((left[data[i]] - 0.5) / sum(left.values()))
                break
            if left:
                total += np.log10(len(left) / 2 / sum(left.values()))
            offered |= set(left)
        else:
            total -= np.log10(256 - len(offered))
    return total


@pytest.mark.parametrize("in_table", [1 << 20, 50])
def test_bytes_are_predicted_across_words(docs, spark, monkeypatch, in_table):
    monkeypatch.setattr(prediction, "TABLE_TERMS", in_table)
    texts = _texts()
    mixed = " ".join(sorted(_words(texts[3])))
    more = spark.createDataFrame([(1000, mixed, True), (1001, texts[3], True), (1002, "unseen \u00fc~", True)], "doc_id bigint, text string, held_out boolean")
    rows = docs.selectExpr("doc_id", "text", "doc_id % 4 = 0 AS held_out").union(more)
    got = {r["doc_id"]: r["score"] for r in prediction.text_scores(rows).collect()}
    trained = [t for i, t in enumerate(texts) if i % 4]
    for i, text in [*enumerate(texts), (1000, mixed), (1001, texts[3]), (1002, "unseen \u00fc~")]:
        assert got[i] == pytest.approx(_plain_ppm(trained, text))
    assert got[1000] < got[1001]
