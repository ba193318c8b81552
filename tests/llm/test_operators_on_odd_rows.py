"""Each operator against a plain computation on small rows, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import ipaddress
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken

from gridmix.llm import (
    attribution, language, lexicon, near_copies, neighbours, packing, pseudonyms, quality, repeats, sharding,
)
from gridmix.llm.tokens import load_tokenizer, tokenizer_path

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, _words string"


def made_up_texts() -> list[str | None]:
    """Made-up prose with copies, near copies, a shared passage and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgo") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    prose = [[rng.choice(words) for _ in range(120)] for _ in range(8)]
    passage = " ".join(rng.choice(words) for _ in range(60))
    near = [*prose[0]]
    near[60] = "changed"
    texts = [" ".join(p) for p in prose] + [" ".join(prose[1]), " ".join(prose[1]).upper(), " ".join(near)]
    texts += [f"{texts[2][:90]} {passage}\né {texts[3][:50]}", f"Ünd {passage}", "x " * 4000]
    return [*texts, None, "", " \n\t", "one two", "<|endoftext|> Don't Σς 日本 12½"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 3 else "en", None, 1, "clash", "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    with open(tokenizer_path(), encoding="utf-8") as file:
        return load_tokenizer(file.read())


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packing_places_every_token_once(docs, none, tokenizer):
    found = packing.pack_documents(docs, size=64).collect()
    for i, text in enumerate(made_up_texts()):
        ids = [*ids_of(tokenizer, text), 0]
        pieces = sorted((r for r in found if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in pieces] == list(range(0, len(ids), 64))
        assert [r.ids_crc32 for r in pieces] == [
            zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) for r in pieces]
    filled = Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 64
    assert packing.pack_documents(none).count() == 0


def test_sequences_hold_the_ids(docs, tokenizer):
    found = packing.sequences(docs, size=64).collect()
    wanted = Counter(i for t in made_up_texts() for i in [*ids_of(tokenizer, t), 0])
    assert Counter(i for r in found for i in r.ids) == wanted


def test_sequences_of_rows_that_share_an_id(spark, tokenizer):
    texts = {"one two", "three four five", "six"}
    df = spark.createDataFrame([(i, t) for i in (7, None) for t in texts], "doc_id bigint, text string")
    found = [(p.doc_id, tuple(r.ids[p.offset:p.offset + p.length])) for r in packing.sequences(df, size=64).collect() for p in r.pieces]
    assert Counter(found) == Counter((i, (*ids_of(tokenizer, t), 0)) for i in (7, None) for t in texts)


def test_lexicon_round_trip_equals_the_tokenizer(docs, none, tokenizer):
    for row in lexicon.encode_decode(docs, words=40).collect():
        ids = ids_of(tokenizer, made_up_texts()[row.doc_id])
        assert (row.n_tokens, row.ids) == (len(ids), " ".join(map(str, ids)))
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert lexicon.encode_decode(none).count() == 0


def test_line_tokens_add_up(docs, none):
    for rule in attribution.RULES:
        found = attribution.section_tokens(docs, rule=rule).collect()
        for i, text in enumerate(made_up_texts()):
            mine = [r for r in found if r.doc_id == i]
            assert sum(r.n_chars for r in mine) == len(text or "")
            assert len(mine) == max(1, len((text or "").splitlines()))
    assert attribution.section_tokens(none).count() == 0


@pytest.mark.parametrize("longest", [attribution.LONGEST_SPACE, 2])
def test_line_tokens_equal_a_plain_encoding(spark, docs, monkeypatch, longest):
    monkeypatch.setattr(attribution, "LONGEST_SPACE", longest)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], attribution.RANKS), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoding = tiktoken.Encoding("plain", pat_str=attribution.SPLIT, mergeable_ranks=ranks, special_tokens={})
    spaces = ["a   b\n\n\n  c \t\t d    ", "    ", "\n\n\n\n", "x\u3000\u3000\u3000y \x1c\x1c\x1c z"]
    more = spark.createDataFrame([(100 + i, t) for i, t in enumerate(spaces)], "doc_id bigint, text string")
    texts = dict(enumerate(made_up_texts())) | {100 + i: t for i, t in enumerate(spaces)}
    wanted = Counter()
    for doc_id, text in texts.items():
        at, coded = 0, (text or "").encode()
        wanted[doc_id, 0] = 0
        for token in encoding.encode_ordinary(text or ""):
            wanted[doc_id, coded[:at].count(b"\n")] += 1
            at += len(encoding.decode_single_token_bytes(token))
    found = attribution.section_tokens(docs.select("doc_id", "text").union(more)).collect()
    assert {(r.doc_id, r.section): r.n_tokens for r in found if r.n_tokens or not r.section} == dict(wanted)


def test_a_crossing_token_goes_to_one_section():
    ends, starts = np.array([2, 7, 9]), np.array([0, 3, 8])
    assert attribution.attribute(ends, starts, "start")[0].tolist() == [0, 0, 1]
    assert attribution.attribute(ends, starts, "majority")[0].tolist() == [0, 1, 1]


def test_near_copies_equal_brute_force(docs, none):
    texts = made_up_texts()
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_copies.near_copy_groups(docs, 4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert near_copies.near_copy_groups(none).count() == 0


@pytest.mark.parametrize("crowded", [0, 20, near_copies.CROWDED])
def test_texts_of_one_template_lose_no_link(spark, crowded):
    # Made-up texts that share 7 of 10 shingles, some with a close variant.
    rng = random.Random(8)
    template = [f"t{i}" for i in range(140)]
    texts = []
    for i in range(120):
        own = [f"{i}x{j}" for j in range(50)]
        texts.append(own + template)
        if i % 6 == 0:
            changed = [*own, *template]
            changed[rng.randrange(150)] = "changed"
            texts.append(changed)
    rng.shuffle(texts)
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    wanted = {i: min(j for j, y in enumerate(sets) if len(x & y) >= 0.8 * len(x | y)) for i, x in enumerate(sets)}
    assert {r.doc_id: r.component_id for r in near_copies.near_copy_groups(df, crowded=crowded).collect()} == wanted
    assert len(set(wanted.values())) == 120


@pytest.mark.parametrize("together", [0, repeats.TOGETHER])
def test_repeated_strings_equal_brute_force(docs, together):
    coded = [(t or "").encode() for t in made_up_texts()]
    counts = Counter(t[i:i + 200] for t in coded for i in range(len(t) - 199))
    wanted = {(d, i) for d, t in enumerate(coded) for i in range(len(t) - 199) if counts[t[i:i + 200]] > 1}
    found = repeats.repeated_spans(docs, together=together).collect()
    assert {(r.doc_id, r.first + k) for r in found for k in range(r.strings)} == wanted


def test_one_common_passage_does_not_fill_a_task(spark, monkeypatch):
    # Made-up letters around one passage: all its anchors have hundreds of different stretches.
    rng, limit, search = random.Random(3), 40_000, repeats.repeated_strings
    noise = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    passage = noise(260)
    texts = [noise(150) + passage + noise(150) for _ in range(300)]

    def bounded(stretches, size):
        assert sum(map(len, stretches)) <= limit
        return search(stretches, size)

    monkeypatch.setattr(repeats, "repeated_strings", bounded)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = repeats.repeated_spans(df, together=limit).collect()
    counts = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    wanted = {(d, i) for d, t in enumerate(texts) for i in range(len(t) - 199) if counts[t[i:i + 200]] > 1}
    assert {(r.doc_id, r.first + k) for r in found for k in range(r.strings)} == wanted


def test_repeats_are_removed_and_decoded_in_one_python_step(docs, capsys):
    repeats.without_repeats(docs.select("doc_id", "text")).explain()
    repeats.remove_repeats(docs).explain()
    texts, coded = capsys.readouterr().out.split("== Physical Plan ==")[1:]
    assert texts.count("MapInArrow") == coded.count("MapInArrow") > 0


def test_texts_lose_their_repeats(docs, none):
    found = repeats.without_repeats(docs)
    assert found.columns == docs.columns
    texts = {r.doc_id: r.text for r in found.collect()}
    assert texts[4] == made_up_texts()[4] and texts[1] == "" and texts[14] is None
    assert repeats.remove_repeats(none).count() == 0


def test_repeated_rows_are_one_document(spark):
    texts = made_up_texts()
    # Document 3 was loaded three times; id 5 stands for two different texts.
    rows = [(i, texts[i], "en", None, 1, "clash", "clash") for i in (3, 3, 3, 5, 6, 0, 10)]
    rows.append((5, texts[7], "en", None, 1, "clash", "clash"))
    df = spark.createDataFrame(rows, SCHEMA)
    wanted = sorted([(0, texts[0]), (3, texts[3]), (5, texts[5]), (5, texts[7]), (6, texts[6])])
    groups = near_copies.near_copy_groups(df).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in groups) == [
        (0, 0, True), (3, 3, True), (5, 5, True), (5, 5, True), (6, 6, True), (10, 0, False)]
    kept = near_copies.keep_one_of_each(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == wanted
    assert sorted((r.doc_id, r.text) for r in repeats.without_repeats(kept).collect()) == wanted
    alone = repeats.without_repeats(df.where("doc_id IN (3, 5, 6)"))
    assert sorted((r.doc_id, r.text) for r in alone.collect()) == wanted[1:]


def test_quality_statistics_and_verdict(docs, none):
    found = {r.doc_id: r for r in quality.with_statistics(docs.select("doc_id", "text")).collect()}
    for i, text in enumerate(made_up_texts()):
        words = (text or "").split()
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (found[i].n_words, found[i].n_repeat_words) == (len(words), len(repeated))
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} & {13, 14, 15, 16, 17} == set()
    assert quality.keep_good(none).count() == 0


def test_long_texts_have_no_false_repeats(spark):
    # The hashes of these two windows differ in their last 18 bits only.
    text = " ".join(["a b 5660448 a b 22427805", *(f"w{i}" for i in range(2**17))])
    df = spark.createDataFrame([(text,)], "text string")
    assert quality.with_statistics(df).first().n_repeat_words == 0


def test_agreeing_rules_weigh_more():
    counts = {(1, 1, 0): 900, (-1, -1, 0): 60, (-1, 1, -1): 20, (1, -1, 1): 20}
    _, weights = quality.estimate(counts, 3)
    assert weights[0][1] > 0 > weights[0][-1] and weights[1][1] > 0 > weights[1][-1]


def test_pseudonyms_keep_format_and_link_values(spark, none):
    # Made-up personal data.
    texts = ["call +1 (269) 555-3296, card 4799134681044206.", "4799134681044206 on 1987-02-28", None, "",
             "not personal: 4799134681044207, 1987-02-30, 999.1.1.1, 3.4", "a.b@mail.example.com at 10.0.0.1"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in pseudonyms.pseudonymise(df, "key").collect()}
    card = found[1].split()[0]
    assert card in found[0] and card != "4799134681044206" and len(card) == 16
    digits = [int(c) for c in card[::-1]]
    assert sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    assert "555-3296" not in found[0] and "1987-02-28" not in found[1]
    assert [found[i] for i in (2, 3, 4)] == [None, "", texts[4]]
    assert "a.b@" not in found[5] and "10.0.0.1" not in found[5]
    assert pseudonyms.pseudonymise(none, "key").count() == 0


def pseudonyms_of(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return [r.text for r in pseudonyms.pseudonymise(df, "key").orderBy("doc_id").collect()]


def test_cards_next_to_other_numbers_are_replaced(spark):
    # Made-up card numbers.
    plain, spaced = "4799134681044206", "4799 1346 8104 4206"
    around = ["{} 12/27", "{} 123", "2 {}", "2024 {} 77", "{0} {0}", "no. 15-{}, 3 of 4"]
    found = pseudonyms_of(spark, [plain, spaced, *(a.format(c) for c in (plain, spaced) for a in around)])
    assert found[0] != plain and found[1].replace(" ", "") == found[0]
    assert found[2:] == [a.format(c) for c in found[:2] for a in around]
    years = " ".join(map(str, range(1950, 1954))) + " 12 15 18"
    assert pseudonyms_of(spark, [years]) == [years]


def test_keys_in_capitals_are_replaced_by_capitals(spark):
    # A made-up key.
    small = "0123456789abcdef0123456789abcdef01234567"
    found = pseudonyms_of(spark, [small, f"key {small.upper()}.", small[:20] + small[20:].upper()])
    assert found[0] != small and len(found[0]) == 40
    assert found[1:] == [f"key {found[0].upper()}.", found[0]]


def test_phone_numbers_of_all_layouts_are_replaced(spark):
    # Made-up phone and card numbers.
    phones = ["269-555-3296", "1-269-555-3296", "06 12 34 56 78", "0612345678", "+33 6 12 34 56 78", "+33 1 23 45 67 89",
              "020 7946 0958", "030 1234567", "+49 30 123456", "(269) 555-3296"]
    found = pseudonyms_of(spark, [*phones, *(f"4799134681044206 {p} 4799134681044206" for p in phones), "4799134681044206"])
    for old, new, between in zip(phones, found, found[len(phones):]):
        assert new != old and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", old)
        assert between == f"{found[-1]} {new} {found[-1]}"
    others = ["123-45-678", "169-555-3296", "3 4 5", "12.5 100 200"]
    assert pseudonyms_of(spark, others) == others


def test_dates_of_all_layouts_are_replaced(spark):
    # Made-up dates.
    texts = ["1987-02-28", "1987-02-28T08:15", "1987/02/28", "28/02/1987", "28.02.1987", "28-02-1987", "02/28/1987", "on 3/4/1987."]
    found = pseudonyms_of(spark, texts)
    year, month, day = found[0].split("-")
    assert found[0] != texts[0] and found[1:7] == [
        f"{found[0]}T08:15", f"{year}/{month}/{day}", f"{day}/{month}/{year}", f"{day}.{month}.{year}", f"{day}-{month}-{year}", f"{month}/{day}/{year}"]
    assert re.fullmatch(r"on \d+/\d+/19\d\d\.", found[7]) and found[7] != texts[7]
    others = ["1987-02-30T08:15", "31/02/1987", "31.13.1987", "28/02/87654", "/2024/02/28/"]
    assert pseudonyms_of(spark, others) == others


def test_account_numbers_keep_country_layout_and_check(spark):
    # Made-up account numbers with right check digits, and a made-up card number.
    rest = lambda x: int("".join(str(int(c, 36)) for c in x[4:] + x[:4])) % 97
    accounts = ["DE89370400440532013000", "GB82WEST12345698765432", "FR1420041010050500013M02606"]
    spaced = [" ".join(re.findall(".{1,4}", a)) for a in accounts]
    found = pseudonyms_of(spark, [*accounts, *spaced, f"to {accounts[0]}, 4799134681044206"])
    for old, new, apart in zip(accounts, found, found[3:]):
        assert new != old and rest(old) == rest(new) == 1 and apart == " ".join(re.findall(".{1,4}", new))
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", old) and new[:2] == old[:2]
    assert found[6].startswith(f"to {found[0]}, ") and "4799134681044206" not in found[6]
    others = ["DE88370400440532013000", "GB12 WEST 1234 5698 7654 32", "AB12CDEFGHIJKLMNOP"]
    assert pseudonyms_of(spark, others) == others
    card, behind = pseudonyms_of(spark, ["4799 1346 8104 4206", "DE12 4799 1346 8104 4206"])
    assert behind == f"DE12 {card}"


def test_social_security_numbers_can_have_been_issued(spark):
    # Made-up numbers.
    numbers = [f"{a:03}-{g:02}-{n:04}" for a in (1, 665, 667, 899) for g in (1, 50, 99) for n in (1, 9999)]
    found = pseudonyms_of(spark, numbers)
    assert len(set(found)) == len(numbers) and not set(found) & set(numbers)
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", x) for x in found)
    others = ["000-12-3456", "666-12-3456", "912-12-3456", "123-00-4567", "123-45-0000", "1-123-45-6789"]
    assert pseudonyms_of(spark, others) == others


def test_long_network_addresses_have_one_pseudonym_each(spark):
    # Made-up addresses; the first three are the same.
    texts = ["2001:db8::8a2e:370:7334", "2001:0DB8:0:0:0:8a2e:0370:7334", "2001:db8:0::8a2e:370:7334", "2001:db8::1", "fe80::"]
    found = pseudonyms_of(spark, texts)
    parsed = [ipaddress.ip_address(x) for x in found]
    assert found[0] == found[1] == found[2] and len(set(parsed)) == 3 and str(parsed[0]) != texts[0]
    assert found[0].split(":")[:4] == found[3].split(":")[:4] and found[4].startswith("fe80:")
    assert pseudonyms_of(spark, [f"at {texts[0]}: up.", f"{texts[0]}."]) == [f"at {found[0]}: up.", f"{found[0]}."]
    others = ["2024:10:30", "std::vector", "2001:1:2:3:4:5:6:7:8", "12:30:45", "face::off"]
    assert pseudonyms_of(spark, others) == others


def test_one_phone_number_has_one_pseudonym(spark):
    # Made-up phone numbers.
    found = pseudonyms_of(spark, ["+1 (269) 555-3296", "+12695553296", "(269) 555-3296", "1-269-555-3296", "+33 6 12 34 56 78", "+33612345678", "06 12 34 56 78"])
    digits = [re.sub(r"\D", "", x) for x in found]
    assert digits[0] == digits[1] == digits[3] == f"1{digits[2]}" and digits[4] == digits[5] == f"33{digits[6][1:]}"
    assert found[0].startswith("+1 (") and digits[2] != "2695553296" and digits[6][0] == "0"


def test_years_are_no_cards(spark):
    years = ["2023 2024 2025 2026", *(" ".join(str(y + i) for i in range(4)) for y in range(1980, 2025))]
    assert pseudonyms_of(spark, years) == years


def test_no_plan_shows_the_key(spark, docs):
    plan = pseudonyms.pseudonymise(docs, "a-made-up-key")._jdf.queryExecution()
    assert "a-made-up-key" not in plan.toString() + plan.debug().codegenToSeq().toString()
    first, second = (pseudonyms.secret_key(s) for s in (spark, spark.newSession()))
    assert first == pseudonyms.secret_key(spark) and len(first) > 30 and first != second


def test_digit_permutation_is_one_to_one(spark):
    from pyspark.sql import functions as F
    df = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    found = df.select(pseudonyms.permuted_digits(F.col("d"), F.lit("key")).alias("p")).collect()
    assert sorted(r.p for r in found) == [f"{i:03}" for i in range(1000)]


def test_shards_are_even_and_gapless(docs, none):
    found = sharding.shard_documents(docs, 4).collect()
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(4)}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert {r.doc_id: r.text_crc32 for r in found} == {
        i: zlib.crc32((t or "").encode()) for i, t in enumerate(made_up_texts())}
    assert sharding.shard_documents(none).count() == 0


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((300, 16))
    vectors[40:60] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest(df, df.where("vec_id % 20 = 0")).collect()
    right = 0
    for q in range(0, 300, 20):
        scores = neighbours.cosines(vectors[q], vectors)
        wanted = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        right += len({r.vec_id for r in found if r.query_id == q} & set(wanted))
    assert right >= 0.9 * 75 and {r.query_id for r in found} == set(range(0, 300, 20))
    assert neighbours.nearest(df.limit(0), df.limit(0)).count() == 0


def test_repeated_vectors_count_once(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.standard_normal(6).tolist() for i in range(60)}
    rows = [(i, v, "clash", 1) for i, v in vectors.items()] + [(7, vectors[7], "clash", 1)] * 2 + [(8, [9.0] * 6, "clash", 1)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, vector string, cell int")
    found = neighbours.nearest(df, df.where("vec_id IN (7, 9)")).orderBy("query_id", "rank").collect()
    vectors[8] = min(vectors[8], [9.0] * 6)
    for at, query in enumerate((7, 9)):
        scores = {i: neighbours.cosines(np.array(vectors[query]), np.array([v]))[0] for i, v in vectors.items() if i != query}
        wanted = sorted(scores, key=lambda i: (-scores[i], i))[:5]
        mine = found[5 * at:5 * at + 5]
        assert [(r.query_id, r.rank, r.vec_id) for r in mine] == [(query, n + 1, i) for n, i in enumerate(wanted)]
        assert [r.score for r in mine] == pytest.approx([scores[i] for i in wanted], abs=1e-15)


def test_language_of_held_out_texts(spark, docs, none):
    languages = {"en": "the of and thing with that", "fr": "le une élève été dans très"}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(languages[k].split(), k=30)), k) for i in range(60) for k in languages]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.train(df.where("doc_id < 40"))
    found = language.predict(df.where("doc_id >= 40").selectExpr("doc_id * 2 + int(lang = 'fr') AS doc_id", "text"), model).collect()
    assert all(r.lang_pred == ("fr" if r.doc_id % 2 else "en") for r in found)
    assert all(0.5 < r.score <= 1 for r in found)
    few = language.train(df.where("doc_id < 40"), texts=5)
    assert few[0] == model[0] and len(few[1][-1][0]) < len(model[1][-1][0])
    odd = {r.doc_id: r.lang_pred for r in language.predict(docs, model).collect()}
    assert [odd[i] for i in (14, 15, 16)] == ["und"] * 3
    assert {r.lang_pred for r in language.predict(docs, language.train(none)).collect()} == {"und"}


def test_small_languages_of_one_script_beside_a_large_one(spark):
    rng = random.Random(3)
    latin = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïñòóôõöùúûü", k=6)) for _ in range(300)]
    russian = "мир пить сила жить лист вид книга".split()
    words = {"la": latin, "ru": russian, "uk": [w.replace("и", "і") for w in russian]}
    rows = [(k, " ".join(rng.choices(words[k], k=n))) for k, n in (("la", 20_000), ("ru", 40), ("uk", 40))]
    model = language.train(spark.createDataFrame(rows, "lang string, text string"))
    new = [(i, " ".join(rng.choices(words[k], k=10))) for i, k in enumerate(words)]
    found = language.predict(spark.createDataFrame(new, "doc_id bigint, text string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == dict(enumerate(words))


def test_digest_columns(docs):
    row = lexicon.encode_decode(docs.where("doc_id = 15"), digests=True).first()
    assert row.ids_sha256 == hashlib.sha256(b"").hexdigest()
