"""Each operator against a brute-force version, an exact round trip or held-out cases; all rows are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamsift.llm import (
    decontamination,
    exact_search,
    language_id,
    mixing,
    ngram_join,
    pii,
    sharding,
    token_files,
    toxicity,
    url_filters,
)
from streamsift.llm.components import connected_components
from streamsift.session import checkpoint_root

DOCS = "doc_id bigint, text string, lang string, source string, row string, language string, topic string"
LONG = "word " * 30_000


def words(seed, count, letters="abcdefghij"):
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(3, 7))) for _ in range(count)]


def docs(spark, texts):
    """Rows with odd columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "s", "own row", None, "own topic") for i, t in texts], DOCS)


ODD = [(900, None), (901, ""), (902, "  \n "), (903, "x"), (904, LONG), (904, LONG), (None, "no id here"), (None, None)]


def test_search_matches_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in draw.normal(size=6).round(1)]) for i in range(700)]
    vectors += [(1000 + i, vectors[i][1]) for i in range(60)]  # ties
    odd = [(2000, None), (2001, [None] + [1.0] * 5), (2100, [float("nan")] * 6), (2200, [float("inf")] * 6)]
    table = exact_search.scaled(spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<float>"))
    found = exact_search.nearest(table.where("vec_id % 100 = 0"), table).collect()
    ids = np.array([i for i, _ in vectors])
    parts = np.floor(np.array([v for _, v in vectors], np.float32).astype(float) * 1024)
    want = set()
    for q in np.flatnonzero(ids % 100 == 0):
        scores = parts @ parts[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:10]
        want |= {(int(ids[q]), r, int(ids[i]), int(scores[i])) for r, i in enumerate(best, 1)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == want
    assert exact_search.nearest(table.where("false"), table).count() == 0


def test_raking_meets_every_marginal():
    cells = np.random.default_rng(1).uniform(1, 5, (3, 4))
    rows, columns = np.array([0.3, 0.3, 0.4]), np.array([0.2, 0.3, 0.2, 0.3])
    taken = mixing.rake(cells, [rows, columns], kept=0.3)
    sample = taken * cells / (taken * cells).sum()
    assert np.allclose(sample.sum(axis=1), rows, atol=1e-6) and np.allclose(sample.sum(axis=0), columns, atol=1e-6)
    assert taken.max() <= 1 and np.isclose((taken * cells).sum(), 0.3 * cells.sum())


def test_mixture_keeps_odd_rows_out_and_columns_in(spark):
    table = docs(spark, [(i, "some words here") for i in range(200)] + ODD)
    drawn = mixing.mixed_documents(table)
    assert drawn.where("text is null or text = ''").count() == 0 and 0 < drawn.count() < 208
    assert mixing.mixed_documents(table.where("false")).count() == 0


def test_languages_without_a_target_keep_their_share(spark):
    langs = ["en", "de", "fr", "es", "it", None]
    rows = [(i, "some words here", langs[i % 6], f"s{i % 7}") for i in range(3000)]
    drawn = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"))
    found = {r.lang: r["count"] for r in drawn.groupBy("lang").count().collect()}
    assert abs((found["it"] + found[None]) / sum(found.values()) - 1 / 3) < 0.05 and found["en"] > 1.5 * found["de"]


@pytest.mark.parametrize("hot", ["news", None])
def test_a_dominant_source_of_any_name_is_held_to_a_fifth(spark, hot):
    rows = [(i, "some words here", "en", hot if i % 10 < 5 else f"s{i % 10}") for i in range(6000)]
    drawn = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"))
    found = {r.source: r["count"] / 3000 for r in drawn.groupBy("source").count().collect()}
    assert abs(found.pop(hot) - 0.2) < 0.03 and len(found) == 5 and all(abs(s - 0.16) < 0.03 for s in found.values())


def test_small_sources_keep_their_share(spark):
    rows = [(i, "some words here", "en", f"src{i % 10}") for i in range(6000)]
    drawn = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"))
    assert all(abs(r["count"] / 3000 - 0.1) < 0.03 for r in drawn.groupBy("source").count().collect())


def test_shards_are_exact_and_lose_nothing(spark):
    table = docs(spark, [(i, f"text {i}") for i in range(995)] + ODD).repartition(7)
    rows = sharding.shuffled(table).select("document.doc_id", "document.text", "shard", "slot").collect()
    sizes = [sorted(r.slot for r in rows if r.shard == s) for s in range(8)]
    assert all(s == list(range(len(s))) for s in sizes) and max(map(len, sizes)) - min(map(len, sizes)) <= 1
    key = lambda r: (str(r[0]), str(r[1]))
    assert sorted(map(key, rows)) == sorted(map(key, table.select("doc_id", "text").collect()))
    assert sharding.shuffled(table.where("false")).count() == 0


def test_hypergeometric_draws_have_the_right_mean_and_limits():
    draw = np.random.default_rng(2)
    counts = [sharding.hypergeometric(draw, 30, 70, 20) for _ in range(4000)]
    assert abs(np.mean(counts) - 6) < 0.15 and abs(np.var(counts) - 20 * 0.3 * 0.7 * 80 / 99) < 0.35
    assert sharding.hypergeometric(draw, 5, 0, 5) == 5 and sharding.hypergeometric(draw, 0, 5, 5) == 0
    assert abs(sharding.hypergeometric(draw, 10**12, 10**12, 10**8) - 5 * 10**7) < 10**5


def test_url_rules_match_a_plain_search(spark):
    hosts = ["example.org", "a.EXAMPLE.org", "badexample.org", "x.com", "fr.com", "www.casino-win.com", "org", "x.net"]
    urls = [f"http://{h}{p}" for h in hosts for p in ["", "/", "/es/1", "/en/12", "/en/2", "/fr/?a=/de/", "/de/x#f", "?q=/es/"]]
    urls += [None, "", "no scheme/es/", "://example.org/es/", "a://b.com/fr/://c", "HTTP://É.org/es/"] + urls[:5]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rules = spark.createDataFrame([(*r, 1) for r in url_filters.ADDRESS_RULES], "rule string, verdict string, priority int")
    for row in url_filters.judge(pages, rules).collect():
        rest = (row.url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fits = [r for r, _ in url_filters.ADDRESS_RULES if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        assert (row.host, row.path, row.fit and row.fit.rule) == (host, path, max(fits, key=len, default=None)), row.url


def test_url_rule_with_a_star_and_without_a_whole_word(spark):
    pages = spark.createDataFrame([(1, "http://xpillsx.com/a"), (2, "http://b.com/")], "page_id bigint, url string")
    rules = spark.createDataFrame([("*pills*/", "block", 1)], "rule string, verdict string, priority int")
    assert {r.page_id for r in url_filters.judge(pages, rules).where("fit is not null").collect()} == {1}


def test_leaks_are_found_whole_and_reordered(spark):
    item = words(1, 40)
    parts = [item[:13], item[13:27], item[27:]]
    other = words(2, 400)
    texts = [
        (1, " ".join(other[:100] + item + other[100:])),
        (2, " ".join(other[:50] + parts[2] + other[50:60] + parts[0] + other[60:70] + parts[1]).upper()),
        (3, " ".join(other)),
        (4, " ".join(other + item[:12])),
        *ODD,
    ]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id bigint, text string")
    found = decontamination.benchmark_leaks(docs(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.covered, r.passages) for r in found} == {(1, 7, 40, 1), (2, 7, 40, 3)}
    kept = decontamination.without_leaks(docs(spark, texts), benchmark)
    assert kept.count() == len(texts) - 2 and kept.columns == docs(spark, []).columns
    assert decontamination.benchmark_leaks(docs(spark, texts), benchmark.where("false")).count() == 0


def test_join_matches_brute_force(spark):
    draw, texts = random.Random(4), []
    for group in range(12):
        base = words(group, 120)
        for _ in range(7):
            copy = list(base)
            for place in draw.sample(range(120), draw.randint(0, 4)):
                copy[place] = "changed"
            texts.append((len(texts), " ".join(copy)))
    texts += [(500, "a b"), (501, "A, b!"), (502, "b a"), (503, None), (504, ""), (505, "?"), (506, "?"), (507, LONG), (508, LONG)]
    sets = {i: set(ngram_join.gram_set(t).tolist()) for i, t in texts}
    links = dict.fromkeys(sets, 0)
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
    found = {r.doc_id: r for r in ngram_join.near_duplicates(docs(spark, texts)).collect()}
    assert {i: r.links for i, r in found.items()} == links
    assert found[501].class_id == 500 and found[508].class_id == 507 and found[506].class_id == 506
    kept = ngram_join.without_near_duplicates(docs(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.class_id for r in found.values()})


def test_repeated_and_null_ids_stay_one_document_each(spark):
    kept = ngram_join.without_near_duplicates(docs(spark, ODD))
    assert kept.where("doc_id = 904").count() == 1 and kept.where("doc_id is null").count() == 2
    assert ngram_join.without_near_duplicates(docs(spark, [])).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {200: 200}


def test_token_files_return_the_library_ids(spark):
    vocabulary = token_files.vocabulary_file()
    draw = random.Random(6)
    marks = [" ", "  ", "\n", "\t", "\r", "\x1c", "\xa0", "\u3000", "a", "Bc", "'s", "12", "!", "é", "漢字", "<|endoftext|>"]
    texts = [(i, "".join(draw.choices(marks, k=draw.randrange(30)))) for i in range(300)] + [(900, None), (901, LONG), (901, LONG)]
    texts += [(902, "a<|endoftext|>b"), (903, "one two <|endoftext|> three four")]
    found = sorted(token_files.token_digest(docs(spark, texts).repartition(5)).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_str(vocabulary), 0
    for row, (doc_id, text) in zip(found, texts, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def library_ids(encoder, texts):
    return [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, encoder.kind).tobytes() for t in texts]


def test_words_that_differ_in_marks_alone_are_encoded_once():
    encoder, given = token_files.TextEncoder(token_files.vocabulary_file()), []
    texts = [" ".join(w + mark for w in words(1, 200)) for mark in ("", ",", ".", "!", "?;")]
    own = encoder._ids
    encoder._ids = lambda parts: given.extend(parts) or own(parts)
    assert encoder.encode(pa.array(texts)) == library_ids(encoder, texts)
    assert sum(map(len, given)) < 1.5 * len(texts[0])


def test_cut_words_keep_the_library_ids():
    encoder, draw = token_files.TextEncoder(token_files.vocabulary_file()), random.Random(8)
    parts = [" ", " ", " ", "\n", "a", "Bc", "'s", "'", "12", "!", ".", ",", "é", "ß", "×", "ª", "漢字", "\u0301", "—", "_"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(40))) for _ in range(3_000)]
    assert encoder.encode(pa.array(texts)) == library_ids(encoder, texts)


def test_code_is_optimal_and_limited():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34])
    assert code_bits(counts, 16) == 1 * 8 + 1 * 8 + 2 * 7 + 3 * 6 + 5 * 5 + 8 * 4 + 13 * 3 + 21 * 2 + 34 * 1
    assert code_bits(counts, 16) < code_bits(counts, 5) <= code_bits(counts, 4)
    lengths = token_files.code_lengths(counts, 4)
    assert lengths.max() <= 4 and sum(2.0**-lengths) <= 1


def code_bits(counts, limit):
    return int((counts * token_files.code_lengths(counts, limit)).sum())


@pytest.fixture(scope="module")
def spoken(spark):
    rows = [(i, " ".join(words(i, 60, "abcde")), "xx") for i in range(80)] + [(100 + i, " ".join(words(i, 60, "vwxyz")), "yy") for i in range(80)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


def test_language_is_found_and_strange_text_rejected(spark, spoken):
    model = language_id.train(spoken)
    texts = [(1, " ".join(words(999, 50, "abcde"))), (2, " ".join(words(998, 50, "VWXYZ"))), (3, " ".join(words(5, 50, "жзийк"))), *ODD[:3], (5, "123 !")]
    found = {r.doc_id: r.language for r in language_id.identify(docs(spark, texts), model).collect()}
    assert (found[1].lang_pred, found[2].lang_pred) == ("xx", "yy") and not found[1].rejected
    assert found[3].rejected and all(found[i].lang_pred == "und" and found[i].score == 0 for i in (900, 901, 902, 5))
    empty = language_id.identify(docs(spark, texts), language_id.train(spoken.where("false")))
    assert {r.language.lang_pred for r in empty.collect()} == {"und"}


def test_copies_of_a_text_count_once_in_the_sample(spark, spoken, monkeypatch):
    copies = spark.range(4000).selectExpr("id + 1000 as doc_id", "'abcde edcba' as text", "'xx' as lang")
    sizes = spark.sparkContext.accumulator(0)
    fit = language_id._fit

    def counted(sample):
        sizes.add(len(sample))
        return fit(sample)

    monkeypatch.setattr(language_id, "_fit", counted)
    language_id.train(spoken.unionByName(copies))
    assert 150 <= sizes.value <= 161


def test_language_fit_needs_little_more_memory_than_its_vectors():
    texts = [" ".join(words(i, 30, "abcdefghijklmnop")) for i in range(1500)]
    sample = next(language_id._sampled_counts(iter([pd.DataFrame({"lang": "xx", "text": texts})])))
    assert sample["weights"].map(len).sum() < len(texts) * language_id.BUCKETS / 4
    tracemalloc.start()
    try:
        language_id._fit(sample)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 1.5 * len(texts) * language_id.BUCKETS * 4


def test_unseen_language_in_the_same_script_is_rejected(spark):
    # Made-up languages: each has its own syllables and shares a third of its words with the others.
    own = {lang: words(lang, 150, "abcdefghijklmnop") for lang in ("xx", "yy", "zz", "shared")}

    def text(lang, seed):
        draw = random.Random(seed)
        return " ".join(draw.choice(own["shared" if draw.random() < 0.33 else lang]) for _ in range(80))

    rows = [(i, text(lang, f"{lang}{i}"), lang) for lang in ("xx", "yy") for i in range(200)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    rejected = {lang: model.predict([text(lang, f"new {lang}{i}") for i in range(100)])["rejected"].mean() for lang in ("xx", "yy", "zz")}
    assert rejected["zz"] > 0.95 and rejected["xx"] < 0.05 and rejected["yy"] < 0.05


def test_toxic_texts_are_told_from_clean_ones(spark):
    slurs = {0: ["vilewort"], 4: ["vilewort", "nastling"], 8: ["nastling"]}
    rows = [(i, " ".join(words(i, 60) + slurs.get(i % 12, []) + ["you"]), int(i % 12 in slurs)) for i in range(900)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))
    texts = [(1, " ".join(words(8001, 60) + ["Vilewort", "you"])), (2, " ".join(words(8002, 60))), *ODD]
    found = {r.doc_id: r.toxicity for r in toxicity.score(docs(spark, texts), model).collect()}
    assert found[1] >= 0.7 > found[2] and all(0 <= s < 0.7 for i, s in found.items() if i != 1)
    flat = toxicity.train(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int").where("false"))
    assert {r.toxicity for r in toxicity.score(docs(spark, texts), flat).collect()} == {0.0}


def test_surrogates_hide_entities_and_keep_identity(spark):
    phone, mail = "+1 (017) 555-7713", "nd.34@mail7.example.com"
    texts = [(1, f"Call {phone}, {mail}."), (2, f"{mail.upper()}!! +1 017 555 7713"), (3, "Mrs. Smith and Anna Smith met Herr Jones"), (4, "Version 2.0, 12:30"), *ODD]
    found = {r.doc_id: r for r in pii.replace_personal_data(docs(spark, texts), "key").collect()}
    shape = re.fullmatch(r"Call (\+1 \(\d{3}\) \d{3}-\d{4}), ([a-z]{2}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com)\.", found[1].text)
    assert shape and shape[1] != phone and shape[2] != mail
    assert found[2].text == f"{shape[2].upper()}!! " + re.sub(r"[()]", "", shape[1]).replace("-", " ")
    names = re.fullmatch(r"Mrs\. (\w+) and (\w+) (\w+) met Herr (\w+)", found[3].text)
    assert names[1] == names[3] != names[4] and names[2] in pii.GIVEN_NAMES[1] and names[2] != "Anna"
    assert found[4].text == texts[3][1] and all(found[i].text == t for i, t in ODD[:5])


def test_spellings_of_a_number_and_a_surname_share_a_surrogate(spark):
    # Made-up people and numbers.
    numbers = ["+49 151 12345678", "+4915112345678", "+49 (0)151 12345678"]
    people = ["Anna Smith", "Anna Smith President", "Mr Smith Kennedy", "John Kennedy Smith", "Anna Smith Monday"]
    found = pii.replace_personal_data(docs(spark, list(enumerate(numbers + people))), "key")
    new = [r.text for r in found.orderBy("doc_id").collect()]
    assert all(n.startswith("+49") for n in new[:3]) and new[2].startswith("+49 (0)")
    digits = {re.sub(r"\(0\)|\D", "", n) for n in new[:3]}
    assert len(digits) == 1 and "4915112345678" not in digits
    smith = new[3].split()[1]
    assert new[4].split()[1:] == [smith, "President"] and new[7].split()[1:] == [smith, "Monday"]
    kennedy = new[5].split()[2]
    assert new[5] == f"Mr {smith} {kennedy}" and new[6].split()[1:] == [kennedy, smith] and smith != kennedy


def test_hub_with_many_neighbours_is_one_component(spark):
    edges = [(0, i) for i in range(1, 500)] + [(i, i + 1) for i in range(600, 640)] + [(700, 700)]
    found = connected_components(spark.createDataFrame(edges, "a int, b int"))
    want = {i: 0 for i in range(500)} | {i: 600 for i in range(600, 641)} | {700: 700}
    assert {r.node: r.component for r in found.collect()} == want


def test_small_tables_of_edges_are_saved_in_few_files(spark):
    cores = spark.sparkContext.defaultParallelism
    changed = {"spark.sql.shuffle.partitions": str(5 * cores), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    saved = Path(checkpoint_root(spark).removeprefix("file:"), "streamsift", "edges")
    old = set(saved.glob("*"))
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        edges = spark.range(2000).selectExpr("2 * id as a", "2 * id + 1 as b")
        found = connected_components(edges, 2000)
        assert found.where("component = node - node % 2").count() == found.count() == 4000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    new = set(saved.glob("*")) - old
    assert new and all(len(list(folder.glob("part-*"))) <= cores for folder in new)


def test_common_spellings_of_personal_data_are_replaced(spark):
    # Made-up or documentation values.
    private = ["555-123-4567", "030 1234567", "01 23 45 67 89", "2001:db8::8a2e:370:7334", "2001:db8:0:0:1:0:0:1", "DE89370400440532013000"]
    private += ["GB29 NWBK 6016 1331 9268 19", "3782 822463 10005", "John Fitzgerald Kennedy", "John F. Kennedy", "Mr. Ludwig van Beethoven"]
    plain = ["at 12:30:45 on 2024-01-15", "std::vector and a[::2]", "1.234.567 of 100 200 300", "Version 10.2.1"]
    found = pii.replace_personal_data(docs(spark, [(i, f"see {t}, then") for i, t in enumerate(private + plain)]), "key")
    texts = {r.doc_id: (r.text, r.entities) for r in found.collect()}
    for i, old in enumerate(private):
        new, entities = texts[i]
        shape = re.sub(r"\d", "0", new) if old[0].isdigit() and ":" not in old else None
        assert entities == 1 and shape in (None, re.sub(r"\d", "0", f"see {old}, then")), (old, new)
        assert not set(re.findall(r"\w{5,}", old)) & set(re.findall(r"\w{5,}", new)), (old, new)
    assert [texts[len(private) + i] for i in range(len(plain))] == [(f"see {t}, then", 0) for t in plain]


def test_distinct_entities_keep_distinct_surrogates(spark):
    addresses = [f"{a}@{b}.co" for a in "abcdefghijkl" for b in "mnopqrstuvwx"]
    found = pii.replace_personal_data(docs(spark, list(enumerate(addresses))), "key")
    new = [r.text for r in found.collect()]
    assert len(set(new)) == len(addresses) and not set(new) & set(addresses)


def test_vocabulary_folder_can_be_given():
    assert token_files.vocabulary_file(os.environ["TOKENIZER_DIR"]) == token_files.vocabulary_file()


def test_word_count_ignores_missing_text(spark):
    rows = spark.createDataFrame([("a b c",), ("",), (None,)], "t string")
    assert [r[0] for r in rows.select(mixing.word_count(F.col("t"))).collect()] == [3, 0, 0]
