"""The operators against brute force, exact round trips and held-out rows. All texts are
made up for these tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixtape.llm import queries, token_files
from fixtape.llm.components import connected_components
from fixtape.llm.decontamination import benchmark_overlaps
from fixtape.llm.line_dedup import _bucket_links, _different_buckets, drop_repeated_lines, similar_lines
from fixtape.llm.packing import best_fit, pack_documents
from fixtape.llm.pseudonyms import permute, pseudonymise
from fixtape.llm.quality_rules import apply_quality_rules
from fixtape.llm.simhash import close_pairs, fingerprint, simhash_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n))


def test_quality_counts_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["a", "b", "c#", "dé$", "the"], k=n)) for n in (0, 1, 2, 3, 4, 9, 40, 300)]
    texts += ["x y z\nx y z\n\n \nx y z q", "a a a a a", "one\ntwo\none\n"]
    for row in apply_quality_rules(_docs(spark, texts)).collect():
        text, words = texts[row["doc_id"]], WORD.findall(texts[row["doc_id"]])
        grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(covered)
        assert row["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_permutation_meets_every_value_once(spark):
    pair = F.array((F.col("id") / 7).cast("long"), F.col("id") % 7)
    radices = F.array(F.lit(13).cast("long"), F.lit(7).cast("long"))
    found = spark.range(13 * 7).select(permute(pair, radices, "k").alias("p")).distinct().collect()
    assert len(found) == 13 * 7 and all(0 <= r["p"][0] < 13 and 0 <= r["p"][1] < 7 for r in found)


def test_pseudonyms_keep_format_and_links(spark):
    texts = ["card 4111111111111111 or 4111-1111-1111-1111", "order 4111111111111112, version 4.0.1",
             "ann.b9@example.org born 1980-02-29", "born 29/02/1980, not 1981-02-29", "host 10.2.3.4 not 999.2.3.4"]
    new = [r["text"] for r in pseudonymise(_docs(spark, texts), "key").orderBy("doc_id").collect()]
    first, second = re.fullmatch(r"card (\d{16}) or (\d{4}-\d{4}-\d{4}-\d{4})", new[0]).groups()
    assert first == second.replace("-", "") != "4111111111111111"
    assert sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(first))) % 10 == 0
    assert new[1] == texts[1]
    year, month, day = re.search(r"born (\d{4})-(\d\d)-(\d\d)$", new[2]).groups()
    assert new[3] == f"born {day}/{month}/{year}, not 1981-02-29" and "ann.b9" not in new[2]
    assert new[4].endswith("not 999.2.3.4") and "10.2.3.4" not in new[4]


def test_numbers_of_every_grouping_are_replaced_whole(spark):
    # Numbers made up for this test, each with the text that follows it.
    cases = [("ES91 2100 0418 4502 0005 1332", " 12 mayo"), ("ES9121000418450200051332", " EUR"),
             ("BE68 5390 0754 7034", " BIC"), ("+33 6 12 34 56 78", ""), ("06 12 34 56 78", " ou"), ("+49 30 901820", "."),
             ("030 901820", ""), ("0171 123 4567", ""), ("+34 912 345 678", ""), ("612 34 56 78", ""), ("91 234 56 78", ""),
             ("020 7946 0958", ""), ("+33612345678", ""), ("+1 555-123-4567", ""), ("3782 822463 10005", "")]
    rows = pseudonymise(_docs(spark, [f"x: {value}{after}" for value, after in cases]), "key").orderBy("doc_id").collect()
    for (value, after), row in zip(cases, rows):
        new = row["text"].removeprefix("x: ").removesuffix(after)
        assert row["n_replaced"] == 1 and new != value and row["text"].endswith(after)
        assert re.sub(r"[A-Z0-9]", "0", new) == re.sub(r"[A-Z0-9]", "0", value)


def test_plain_numbers_and_dates_are_no_telephone_numbers(spark):
    texts = ["from 1 200 000 to 12 345 678", "1914-1918 and 2020 2021", "+20 000 000 and 3.14159 26535", "10:30 0.25 0 100 200"]
    assert [r["text"] for r in pseudonymise(_docs(spark, texts), "key").orderBy("doc_id").collect()] == texts


def test_lines_with_a_changed_letter_are_near_copies(spark):
    rng = random.Random(17)
    lines = [_sentence(rng, 16) for _ in range(30)]
    docs = _docs(spark, lines + [f"{x[:40]}#{x[41:]}" for x in lines])
    assert drop_repeated_lines(docs).agg(F.sum("n_dropped_lines")).first()[0] == 30


def test_near_copies_are_found_among_many_lines_of_one_template(spark):
    rng = random.Random(19)
    template, lines = _sentence(rng, 60), []
    for _ in range(200):
        own = f"{template} {''.join(rng.choices('abcdefghijklmnop', k=110))}"
        lines += [own, f"{own} x", f"{own} y"]
    docs = _docs(spark, rng.sample(lines, len(lines)))
    assert drop_repeated_lines(docs).agg(F.sum("n_dropped_lines")).first()[0] == 400


def _pairs_of_one_template(n: int) -> list[str]:
    """Pairs of lines just above the threshold; lines of different pairs share only the template."""
    rng = random.Random(23)
    letters = lambda k: "".join(rng.choices("abcdefghijklmnop", k=k))
    template, lines = _sentence(rng, 60), []
    end = len(template) // 8
    for _ in range(n):
        own = f"{template} {letters(end)}"
        lines += [own + letters(end), own + letters(end)]
    return rng.sample(lines, len(lines))


def test_every_pair_is_found_in_a_crowded_bucket(spark):
    assert drop_repeated_lines(_docs(spark, _pairs_of_one_template(300))).agg(F.sum("n_dropped_lines")).first()[0] == 300


def test_no_pair_is_lost_where_a_bucket_is_dealt_over_many_tasks(spark):
    lines = spark.createDataFrame([(x,) for x in _pairs_of_one_template(60)], "line string").select(
        F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit("second"), "line").alias("b")).alias("h"), "line")
    groups = similar_lines(lines, block=16).groupBy("component").count().collect()
    assert [r["count"] for r in groups] == [2] * 60


@pytest.mark.parametrize("block", [1 << 20, 2000])
def test_a_bucket_of_near_copies_gives_few_links_and_loses_none(spark, block):
    rng = random.Random(8)
    texts = []
    for _ in range(3):
        words = _sentence(rng, 80).split(" ")
        for _ in range(40):
            near = list(words)
            for k in rng.sample(range(80), rng.randint(1, 4)):
                near[k] = _sentence(rng, 1)
            texts.append(" ".join(near))
    grams = [{t[k:k + 5] for k in range(len(t) - 4)} for t in texts]
    alike = [(a, b) for a in range(120) for b in range(a) if len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])]
    lines = spark.createDataFrame(list(enumerate(texts)), "a long, line string")
    members = lines.selectExpr("1L as key", "120L as n", f"{sum(map(len, texts))}L as bytes", "a as h")
    links = _bucket_links(members, lines, 0.8, block).checkpoint()
    blocks = sum(map(len, texts)) // block + 1
    assert len(alike) > 1000 and links.count() < 120 * blocks
    found, wanted = (sorted(connected_components(x).collect()) for x in (links, spark.createDataFrame(alike, "a long, b long")))
    assert found == wanted


def test_buckets_of_the_same_lines_are_compared_once(spark):
    members = spark.createDataFrame([(key, h) for key, lines in {1: (5, 6), 2: (6, 5), 3: (5, 6, 7), 4: (7, 8)}.items() for h in lines], "key long, h long")
    assert sorted(map(tuple, _different_buckets(members).collect())) == [(1, 5), (1, 6), (3, 5), (3, 6), (3, 7), (4, 7), (4, 8)]


def test_short_lines_are_dropped_only_as_exact_copies(spark):
    rows = drop_repeated_lines(_docs(spark, ["Read more\n\nRead mare", "Read more\n\n今日は雨です。", "今日は雨です。"])).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == ["Read more\n\nRead mare", "\n今日は雨です。", ""]


def test_fuzzy_lines_leave_one_of_each_group(spark):
    rng = random.Random(5)
    line, other = _sentence(rng, 60), _sentence(rng, 60)
    near = line.split(" ")
    near[30] = "changed"
    docs = _docs(spark, [f"{line}\n{other}", " ".join(near), line, f"{_sentence(rng, 60)}\nshort\nshort"])
    kept = {r["doc_id"]: r for r in drop_repeated_lines(docs).collect()}
    assert [kept[i]["n_dropped_lines"] for i in range(4)] == [0, 1, 1, 1]
    assert kept[0]["text"] == f"{line}\n{other}" and kept[1]["text"] == ""


def test_benchmark_items_are_found_despite_replaced_words(spark):
    rng = random.Random(7)
    items = [_sentence(rng, 30) for _ in range(5)]
    changed = items[2].split(" ")
    changed[7], changed[19] = "other", "words"
    docs = _docs(spark, [f"{_sentence(rng, 40)} {items[0].upper()}! {_sentence(rng, 9)}", " ".join(changed), _sentence(rng, 80),
                         " ".join(items[3].split(" ")[5:20])])
    found = benchmark_overlaps(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["start"], r["n_equal"]) for r in found} == {(0, 0, 40, 30), (1, 2, 0, 28), (3, 3, 0, 15)}


def test_short_benchmark_items_are_found(spark):
    items = ["What is two plus two?", "Name one prime", "日本の首都はどこですか", "one two three four five six seven", "Paris", "never seen here at all"]
    texts = ["so: what is two plus two? four", "name one prime now", "質問、日本の首都はどこですか。答え", "one two three FIVE five six seven", "in paris today", "what is it",
             "one two three four six", "what is two plus three"]
    found = benchmark_overlaps(_docs(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (7, 0)}


def test_only_letters_tell_a_language():
    from fixtape.llm.language_id import presence

    assert presence("𠀀").any() and not presence("🤔 12 %").any() and not presence(None).any()


def test_a_card_behind_a_short_code_is_replaced(spark):
    # A test number of no real card.
    assert "4111" not in pseudonymise(_docs(spark, ["AB12 4111 1111 1111 1111"]), "key").first()["text"]


def test_components_equal_union_find(spark):
    rng = random.Random(11)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)]
    parent = {n: n for pair in links for n in pair}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {n: root(n) for n in parent} and len(found) == len(parent)


def test_bit_sliced_pairs_equal_brute_force():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2 ** 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (400, 6)).astype(np.uint64)
    values = np.bitwise_xor.reduce(np.c_[np.repeat(base, 10), flips * (rng.random((400, 6)) < 0.5)], axis=1)
    cell = np.sort(rng.integers(0, 3, 400))
    for radius in (0, 3, 4, 7):
        near = (np.bitwise_count(values[:, None] ^ values) <= radius) & (cell[:, None] == cell) & np.triu(np.ones((400, 400), bool), 1)
        assert set(zip(*map(np.ndarray.tolist, close_pairs(cell, values, radius)))) == set(zip(*map(np.ndarray.tolist, np.nonzero(near))))


def test_simhash_groups_equal_brute_force(spark, sf001):
    import xxhash

    found = queries.near_duplicates(spark, sf001).toPandas().sort_values("doc_id", ignore_index=True)
    texts = queries.documents(spark, sf001).select("doc_id", "text").toPandas().sort_values("doc_id")["text"]
    for text, got in zip(texts, found["fingerprint"]):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got == f"{bits:016x}"
    prints = np.array([int(x, 16) for x in found["fingerprint"]], np.uint64)
    near, label = np.bitwise_count(prints[:, None] ^ prints) <= 4, found["doc_id"].to_numpy().copy()
    for _ in range(len(label)):
        label = np.where(near, label, label.max()).min(1)
    assert (label == found["component_id"]).all() and (label != found["doc_id"]).any()
    assert fingerprint("A b") == fingerprint(" a\nB ") and fingerprint(None) == 0


def test_token_files_round_trip(spark, sf001):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    want, start = [], 0
    for row in queries.documents(spark, sf001).orderBy("doc_id").collect():
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, queries.END_ID]
        want.append((row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in queries.tokens(spark, sf001).orderBy("doc_id").collect()] == want


@pytest.mark.parametrize("word", ["don't", "ΑΣ", "İx", "a b", "été", "<|endoftext|>x", "x‍y", "ﬁ", "３", "日本語", "\x1c"])
def test_words_are_encoded_as_in_whole_texts(word):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    encoder, text = token_files.WordEncoder.of(path), f"so {word}, {word}\n{word}s"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_blocks_of_wide_ids_round_trip():
    ids = np.random.default_rng(2).zipf(1.2, 100_001).clip(max=3_000_000).astype("<u4")
    for part in (ids, ids[:1], ids[:0]):
        assert (token_files.decode_block(*token_files.encode_block(part), len(part)) == part).all()


def test_packing_places_every_word_once(spark):
    rng = random.Random(13)
    texts = [_sentence(rng, rng.choice((1, 30, 200, 1500))) for _ in range(60)]
    rows = pack_documents(_docs(spark, texts), lengths=(64, 256, 512)).toPandas()
    for doc_id, own in rows.sort_values("piece").groupby("doc_id"):
        assert "".join(own["text"]) == texts[doc_id]
    for _, own in rows.groupby("sequence_id"):
        used, length = own["n_tokens"].sum(), own["length"].iloc[0]
        assert used == own["used"].iloc[0] <= length and length == min(c for c in (64, 256, 512) if c >= used)
    sizes = [rng.randint(1, 512) for _ in range(2000)]
    bins = best_fit(sizes, (64, 256, 512))
    assert sorted(i for _, b in bins for i in b) == list(range(2000))
    assert sum(sizes) > 0.98 * sum(length for length, _ in bins)


def test_held_out_languages(spark, sf01):
    judged = queries.languages(spark, sf01).filter("held_out").join(queries.documents(spark, sf01), "doc_id")
    assert judged.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.95
