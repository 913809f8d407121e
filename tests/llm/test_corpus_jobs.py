"""Each corpus job against a plain reckoning of its rule, on small made-up texts."""

from __future__ import annotations

import json
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from applause.llm import chat, components, decontaminate, language, mixing, pii, quality, sharding, simhash, suffix_dedup, token_files
from tests.llm.conftest import corpus, prose


def test_every_job_takes_odd_and_empty_tables(spark, odd_docs, no_docs):
    bench = spark.createDataFrame([(None, None), ("1", ""), ("2", prose(2, 20)), ("2", prose(2, 20))], "item_id string, text string")
    model = language.train(odd_docs, F.lit(True))
    jobs = {
        "quality": quality.judge,
        "simhash": simhash.near_duplicates,
        "contamination": lambda d: decontaminate.contamination(d, bench),
        "mix": mixing.plan_mix,
        "shards": sharding.with_shards,
        "repeats": suffix_dedup.remove_repeats,
        "pii": pii.personal_data,
        "language": lambda d: language.identify(d, model),
    }
    for name, job in jobs.items():
        assert job(odd_docs).count() == odd_docs.count(), name
        assert job(no_docs).count() == 0, name
    for stage in (quality.keep_good, simhash.keep_first, mixing.mix, lambda d: decontaminate.keep_clean(d, bench)):
        assert stage(odd_docs).columns == odd_docs.columns
        assert stage(no_docs).count() == 0


def test_filters_tell_rows_apart_that_share_an_id_or_have_none(spark):
    def table(*rows):
        return spark.createDataFrame([(i, text, "en", "a") for i, text in rows], "doc_id bigint, text string, lang string, source string")

    def left(docs):
        return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)

    one, two, three = (prose(i) for i in (21, 22, 23))
    bench = spark.createDataFrame([("b", two)], "item_id string, text string")
    assert left(quality.keep_good(table((1, one), (1, "short"), (None, "short"), (None, two)))) == [(1, one), (None, two)]
    assert left(decontaminate.keep_clean(table((1, one), (1, two), (None, two), (None, three)), bench)) == [(1, one), (None, three)]
    copies = table((5, one), (5, one), (7, one), (None, one), (5, two), (None, three), (None, three))
    assert left(simhash.keep_first(copies)) == sorted([(5, one), (5, two), (None, three)], key=str)


def test_repeated_words_match_a_plain_count(spark):
    phrase = prose(5, 9)
    texts = [f"{phrase} {prose(6, 5)} {phrase}", "a " * 40, prose(7), "x\ny\nx\n\n\nx", f"{phrase}\n{phrase}\n#$"]
    for row in quality.text_statistics(corpus(spark, texts)).collect():
        words = re.findall(quality.WORD, texts[row.doc_id])
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        again = {i + k for i, x in enumerate(runs) if Counter(runs)[x] > 1 for k in range(8)}
        lines = [x for x in texts[row.doc_id].split("\n") if x.strip()]
        assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (len(words), len(again), len(lines) - len(set(lines)))


def test_junk_is_an_outlier_and_prose_is_not(spark):
    texts = [prose(i, 40 + i % 90) for i in range(300)] + [" ".join(x + "$$$" for x in prose(i).split()) for i in range(900, 905)]
    rows = quality.judge(corpus(spark, texts)).collect()
    assert {r.doc_id for r in rows if not r.kept} == set(range(300, 305))


@pytest.mark.parametrize("clean", [30, 60, 120])
def test_junk_is_rejected_in_tables_of_any_size(spark, clean):
    junk = " ".join(x + "$$$" for x in prose(900).split())
    docs = corpus(spark, [prose(i, 40 + i % 90) for i in range(clean)] + [junk])
    # A language with this one text only is held against all documents.
    alone = corpus(spark, [junk], lang="xx", source=None).withColumn("doc_id", F.lit(1000).cast("long"))
    assert {r.doc_id for r in quality.judge(docs.unionAll(alone)).collect() if not r.kept} == {clean, 1000}


def test_small_sources_come_near_their_targets(spark):
    chance = random.Random(8)
    rows = [(i, f"s{i % 6}", "w " * chance.randint(20, 400)) for i in range(60)]
    mixed = mixing.plan_mix(spark.createDataFrame(rows, "doc_id bigint, source string, text string"))
    for r in mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken")).collect():
        assert abs(r.taken - r.target) < 0.15 * r.target, r


def test_long_clean_text_is_kept(spark):
    lines = [prose(i, 10) for i in range(10_000)]
    lines[5000:5040] = lines[:40]
    texts = [prose(i, 40 + i % 90) for i in range(300)] + ["\n".join(lines)]
    (row,) = quality.judge(corpus(spark, texts)).filter("doc_id = 300").collect()
    assert (row.n_words, row.n_dup_lines, row.kept) == (100_000, 40, True)


def test_fingerprints_and_links_match_brute_force(spark):
    chance = random.Random(3)
    seeds = [chance.getrandbits(64) for _ in range(12)]
    near = {s ^ sum(1 << b for b in chance.sample(range(64), chance.randint(0, 4))) for s in seeds for _ in range(25)}
    prints = [x - (1 << 64) if x >> 63 else x for x in sorted(near)]
    links = simhash.links(spark.createDataFrame([(x,) for x in prints], "fingerprint bigint"))
    got = {r.node: r.root for r in components.components(links).collect()}
    root = {x: x for x in prints}
    for _ in prints:
        for a in prints:
            root[a] = min(root[b] for b in prints if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    assert {x: got.get(x, x) for x in prints} == root
    text = "One two  THREE four"
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in ("one two three", "two three four")]
    assert simhash.fingerprint(text) == hashes[0] & hashes[1]


@pytest.mark.parametrize("radius", [1, 2, 3, 5])
def test_bit_sliced_search_for_any_radius(radius):
    chance = np.random.default_rng(radius)
    prints = chance.integers(0, 256, 300).astype(np.uint64)
    bucket = np.repeat(np.arange(3), 100)
    a, b = simhash.near_pairs(prints, bucket, radius)
    assert all((int(prints[x]) ^ int(prints[y])).bit_count() <= radius and bucket[x] == bucket[y] for x, y in zip(a, b, strict=True))
    root = list(range(300))
    for x, y in zip(a, b, strict=True):
        old, new = root[y], root[x]
        root = [new if r == old else r for r in root]
    for x in range(300):
        for y in range(x // 100 * 100, x):
            if (int(prints[x]) ^ int(prints[y])).bit_count() <= radius:
                assert root[x] == root[y]


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501)], "a bigint, b bigint")
    assert {(r.node, r.root) for r in components.components(links).collect()} == {(i, 0) for i in range(1, 201)} | {(501, 500)}


def test_benchmark_windows_are_found_at_any_place(spark):
    item, short = prose(11, 20), "Kort Stuk"
    words = item.split()
    texts = [f"{prose(12, 9)} {' '.join(words[3:17])}", " ".join(words[:12]), f"{prose(13, 90)}, KORT... stuk {prose(14, 90)}", item.upper()]
    bench = spark.createDataFrame([("b", item), ("a", item), ("s", short)], "item_id string, text string")
    rows = {r.doc_id: r for r in decontaminate.contamination(corpus(spark, texts), bench).collect()}
    assert [(rows[i].n_hit, rows[i].items, rows[i].contaminated) for i in range(4)] == [
        (14, ["a", "b"], True), (0, [], False), (2, ["s"], False), (20, ["a", "b"], True),
    ]


@pytest.mark.parametrize("most_runs", [suffix_dedup.MOST_RUNS, 3, 1])
def test_repeats_match_brute_force(spark, most_runs):
    chance = random.Random(8)
    base = [prose(i, 40).encode() for i in range(6)]
    texts = []
    for _ in range(40):
        cuts = [chance.choice(base)[chance.randint(0, 60) :][: chance.randint(30, 170)] for _ in range(chance.randint(1, 5))]
        texts.append(b"".join(cuts).decode())
    first = {}
    for i, text in enumerate(texts):
        for at in range(len(text) - 49):
            first.setdefault(text[at : at + 50], i)
    found = suffix_dedup.remove_repeats(corpus(spark, texts), block_bytes=700, most_runs=most_runs)
    for row in found.collect():
        text = texts[row.doc_id]
        gone = {k for at in range(len(text) - 49) if first[text[at : at + 50]] < row.doc_id for k in range(at, at + 50)}
        assert bytes(row.kept).decode() == "".join(x for k, x in enumerate(text) if k not in gone)


def test_no_task_compares_all_ends_of_a_common_passage():
    passage = prose(1, 40)
    texts = pa.table({"doc_id": range(300), "text": [f"{passage} {prose(i + 2, 30)}".encode() for i in range(300)]})
    key = (pa.scalar(0),)
    told = suffix_dedup._settle(20)(key, pa.concat_tables([suffix_dedup._report(1)(key, texts)]))
    sent = suffix_dedup._send(64)(key, texts, told)
    sizes = Counter(sent.column("bucket").to_pylist())
    assert sent.num_rows > 300 and max(sizes.values()) < sent.num_rows / 10


def test_suffixes_group_as_their_bytes_do():
    chance = np.random.default_rng(0)
    data = np.frombuffer(b"".join(bytes(chance.integers(97, 99, 1)) * int(n) for n in chance.integers(1, 70, 90)), np.uint8)
    starts = np.arange(len(data) - 49)
    order, group = suffix_dedup.equal_groups(data, starts)
    strings = [data[i : i + 50].tobytes() for i in order]
    assert sorted(order) == starts.tolist()
    assert len(set(strings)) == len(set(group.tolist())) == len(set(zip(strings, group.tolist(), strict=True)))


def test_targets_stop_at_three_times_a_source(spark):
    rows = [("a", 100, 5.0), ("b", 1000, 2.0), ("c", 5000, 1.0), (None, 0, 5.0)]
    found = mixing.targets(spark.createDataFrame(rows, "source string, source_size bigint, weight double"))
    assert {r.source: round(r.target, 6) for r in found.collect()} == {"a": 300, "b": 3000, "c": 2800, None: 0}


def test_columns_of_any_name_come_back_unchanged(spark):
    extra = {x: F.concat(F.lit(f"{x} of "), F.col("doc_id")) for x in ("s", "c", "l", "size", "copies", "doc", "mix_size", "shard_hash", "shard_entry")}
    docs = corpus(spark, [prose(i, 20) for i in range(60)]).withColumns(extra)
    rows = {tuple(x) for x in docs.collect()}
    mixed, shards = mixing.mix(docs), sharding.with_shards(docs, 2000)
    assert mixed.columns == docs.columns and {tuple(x) for x in mixed.collect()} <= rows
    assert {tuple(x) for x in shards.select(*docs.columns).collect()} == rows


def test_mix_comes_near_its_targets(spark):
    sources = [corpus(spark, [prose(i, 1 + i % 37) for i in range(n)], source=s) for s, n in (("a", 300), ("b", 300), ("c", 900))]
    docs = sources[0].unionAll(sources[1]).unionAll(sources[2])
    plan = mixing.plan_mix(docs).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target"), F.max("copies").alias("most"))
    for r in plan.collect():
        assert abs(r.taken - r.target) < 0.03 * r.target and r.most <= 3
    assert sorted(mixing.mix(docs).collect()) == sorted(mixing.mix(docs).collect())


@pytest.mark.parametrize("limit", [1 << 30, 5000, 400])
def test_shards_keep_the_limit_and_split_no_further(spark, limit):
    rows = sharding.with_shards(corpus(spark, [prose(i, 20) for i in range(200)]), limit).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.n_bytes
    assert len(rows) == 200 and all(sizes[r.shard] == r.shard_bytes <= limit for r in rows)
    for shard in sizes:
        if shard != "all":
            assert sum(n for x, n in sizes.items() if x.startswith(shard[:-1])) > limit


def test_languages_are_told_apart(spark):
    likes = {"aa": "bcd", "bb": "klm", "cc": "rst"}
    chance = random.Random(1)
    text = lambda c: " ".join("".join(chance.choice(c) + chance.choice("aeiou") for _ in range(3)) for _ in range(chance.randint(4, 40)))
    rows = [(i, text(likes[x]), x) for i, x in enumerate(list(likes) * 60)] + [(999, "12 ?", "aa")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.train(docs, F.col("doc_id") % 4 != 0)
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert (found[999].lang_pred, found[999].score) == ("und", 0.0)
    held = [(found[i].lang_pred, lang) for i, _, lang in rows[:-1] if i % 4 == 0]
    assert np.mean([a == b for a, b in held]) > 0.95


def test_formats_of_personal_data():
    # Made-up identifiers; the card number is a published test number.
    text = "a@b.cc@d.ee x+y@h.org. 10.0.0.256 1.2.3.4.5, 4111 1111 1111 1111, 4111-1111-1111-1112, +1 (555) 010-9999 ok"
    assert [(pii.KINDS[k], text[a:b]) for k, a, b in pii.formats(text)] == [
        ("email", "a@b.cc"), ("email", "x+y@h.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]


def test_context_finds_identifiers_without_a_format(spark):
    # Made-up phone and account numbers.
    known = [f"{prose(i, 5)} please call me +1 555 010 {1000 + i} {prose(i + 50, 5)}" for i in range(30)]
    docs = corpus(spark, [*known, f"{prose(98, 5)} please call me 5550107777 {prose(99, 5)}", "order 20250101 came"])
    found = {r.doc_id: r for r in pii.personal_data(docs).collect()}
    assert [len(found[30].known), len(found[30].spans), found[30].spans[0].kind, len(found[31].spans)] == [0, 1, 3, 0]


def test_token_files_give_back_every_id(spark, odd_docs, scratch_dir):
    from tokenizers import Tokenizer

    path, out = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), f"{scratch_dir}/tokens"
    odd = ["a  b", "x \n y", "\n\n z", " lead", "end ", "it's <|endoftext|> now", "a  b", "\x1c c"]
    docs = odd_docs.select("doc_id", "text").unionAll(spark.createDataFrame(list(enumerate(odd, 100)), "doc_id bigint, text string"))
    token_files.write_tokens(docs, path, out)
    tokenizer = Tokenizer.from_file(path)
    want = sorted((r.doc_id or -1, len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1) for r in docs.collect())
    got = token_files.read_documents(spark, out).orderBy("start").collect()
    assert sorted((r.doc_id or -1, r.n_tokens) for r in got) == want
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    encoder = token_files.Encoder(open(path, encoding="utf-8").read())
    chance = random.Random(4)
    signs = ["a", "é", "Z", "7", "12", "'s", "'", "!", "-", " ", " ", "  ", "\n", "\r", "\t", "\u00a0", "\u3000", "\x85", "\0", "中", "\u0301", "²", "😀", "×"]
    texts = odd + ["".join(chance.choices(signs, k=chance.randint(0, 30))) for _ in range(20_000)]
    for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("how", [{}, {"rstrip": True}])
def test_added_tokens_are_found_before_any_cut(how):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = json.load(file)
    marker = definition["added_tokens"][0]
    definition["added_tokens"] = [marker | how, marker | how | {"id": marker["id"] + 1, "content": "<| end of part |>"}]
    text = json.dumps(definition)
    encoder, tokenizer = token_files.Encoder(text), Tokenizer.from_str(text)
    texts = ["plain text", "<|endoftext|>", "a<|endoftext|><|endoftext|>  b", "it's  <| end of part |> now\n<|endoftext|>\nx", "<|endoftext"]
    for x, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
        assert ids.tolist() == tokenizer.encode(x, add_special_tokens=False).ids


def test_planes_round_trip():
    ids = np.random.default_rng(0).integers(0, 1 << 32, 3 * token_files.BLOCK // 2, dtype=np.uint32).astype("<u4").tobytes()
    assert token_files.from_planes(token_files.to_planes(ids)) == ids and token_files.to_planes(b"") == []


def test_snapshots_collapse_into_the_longest_chat(spark):
    # Made-up chat turns.
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye <|im_end|>")]
    logs = [(1, turns[:1]), (2, turns[:2]), (3, turns), (4, turns), (5, [turns[0], ("assistant", None)]), (6, turns[1:])]
    rows = [(c, i, role, text) for c, said in logs for i, (role, text) in enumerate(said)]
    table = spark.createDataFrame(rows + rows[:2] + [(None, 0, "user", "lost")], "conv_id bigint, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.render(table).collect()}
    assert {c: (r.n_turns, r.n_snapshots) for c, r in found.items()} == {3: (3, 2), 5: (2, 1), 6: (2, 1)}
    assert found[5].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert found[3].text.count("<|im_end|>") == 3
    assert chat.render(table.limit(0)).count() == 0
