import random

import pytest
from pyspark.sql import functions as F

from herdlens.llm import (banding, benchmark_leaks, components, fingerprints, language, near_documents, personal_data,
                          repeated_lines, repeated_passages, url_filter, word_arrays)
from herdlens.session import estimated_bytes

ODD_TEXTS = [None, "", " ", "\n\n", "word", "...", "é 漢字 😀", "x" * 30_000, "a b " * 8_000]


def prose(seed, words):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghijklmnop") for _ in range(r.randint(2, 8))) for _ in range(words))


def table(spark, texts, **extra):
    """Documents with ids from 0, and columns whose names operators also use inside."""
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, id string, line string, n_chars long").coalesce(2)


def edited(text, places, word="changed"):
    words = text.split(" ")
    for p in places:
        words[p] = word
    return " ".join(words)


def shingles(text, n=5):
    w = text.split()
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_size_estimates_stay_small_over_many_passes(spark):
    r = random.Random(2)
    order = r.sample(range(300), 300)
    got = components.components(spark.createDataFrame(list(zip(order, order[1:])), "a long, b long"))
    assert estimated_bytes(got) < 1_000_000
    assert {x.root for x in got.collect()} == {0}


def test_near_copies_share_a_class(spark):
    base = [prose(i, 200) for i in range(30)]
    copies = [edited(base[i], [50]) for i in range(10)] + [base[3]] + [edited(base[20], range(0, 200, 6))]
    rows = near_documents.near_duplicate_classes(table(spark, [*base, *copies, *ODD_TEXTS])).collect()
    got = {r.id: r.class_id for r in rows}
    assert len(rows) == len(got) == len(base) + len(copies) + len(ODD_TEXTS)
    for i in range(10):
        assert len(shingles(base[i]) & shingles(copies[i])) / len(shingles(base[i]) | shingles(copies[i])) > 0.8
        assert got[30 + i] == i
    assert got[40] == 3 and got[41] == 41
    assert all(got[i] == i for i in range(42, len(got)))


def test_variants_that_resemble_only_their_source_stay_together(spark):
    source, r = prose(5, 200), random.Random(3)
    variants = [edited(source, [x + r.randrange(30) for x in (5, 50, 100, 160)], f"new{i}") for i in range(300)]
    one, two = map(shingles, variants[:2])
    assert len(one & two) / len(one | two) < 0.75
    rows = near_documents.near_duplicate_classes(table(spark, [*variants, source])).collect()
    assert {r.class_id for r in rows} == {0} and rows[0].class_size == 301


def test_links_in_crowded_buckets_are_all_found(spark):
    # Every text shares the template, and each is a near copy of one other text only.
    keys = spark.range(400).select(F.col("id").alias("key"), F.array(F.lit(1), F.lit(2)).cast("array<long>").alias("bands"))
    got = banding.band_links(keys, lambda pairs: pairs.where("a = 399 - b")).distinct().collect()
    assert {(r.a, r.b) for r in got} == {(399 - i, i) for i in range(200)}


def test_pairs_that_cannot_be_similar_are_never_made(spark):
    import numpy as np
    sets = [{10 * i + k for k in range(100)} for i in range(120)]  # neighbours share 90 of 110, the next but one 80 of 120
    sketches = word_arrays.outlines(np.array([word_arrays.mix(np.array([e], np.uint64))[0] for s in sets for e in sorted(s)]),
                                    np.repeat(np.arange(120), 100), 120)
    outlines = spark.createDataFrame([(i, 100, row.tolist()) for i, row in enumerate(sketches)], "key long, size long, outline array<long>")
    shared = banding.shared_buckets(spark.range(120).select(F.col("id").alias("key"), F.array(F.lit(1).cast("long")).alias("bands")))
    compared = []

    def none_similar(pairs):
        compared.append({(r.a, r.b) for r in pairs.collect()})
        return pairs.where("false")

    banding.links_in_buckets(shared, none_similar, outlines, 0.8).collect()
    assert {(i + 1, i) for i in range(119)} <= compared[0] | compared[1]
    assert len(compared[1]) < 500


def test_first_pairs_that_cannot_be_similar_are_never_fetched(spark):
    shared = banding.shared_buckets(spark.range(40).select(F.col("id").alias("key"), F.array(F.lit(1).cast("long")).alias("bands")))
    bits = F.when(F.col("id") < 2, F.lit(0)).otherwise(F.xxhash64("id"))
    outlines = spark.range(40).select(F.col("id").alias("key"), F.lit(20).cast("long").alias("size"),
                                      F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.when(i == 0, bits).otherwise(bits * 0)).alias("outline"))
    fetched = []

    def similar(pairs):
        fetched.extend(tuple(r) for r in pairs.collect())
        return pairs

    banding.links_in_buckets(shared, similar, outlines, 0.8).collect()
    assert set(fetched) <= {(1, 0)}


def test_many_pairs_of_few_sets_are_compared_like_few_pairs(spark):
    sets = near_documents.cut_lineage(spark.range(12).select(F.col("id").alias("key"), F.sequence(F.lit(1), 10 + F.col("id")).alias("shingles")))
    all_pairs = near_documents.cut_lineage(sets.select(F.col("key").alias("a")).crossJoin(sets.select(F.col("key").alias("b"))).where("a > b"))
    few = near_documents.cut_lineage(all_pairs.where("a - b < 3"))
    assert near_documents._is_crowded(sets, all_pairs) and not near_documents._is_crowded(sets, few)
    for pairs in (all_pairs, few):
        expected = {(r.a, r.b) for r in pairs.collect() if (10 + r.b) / (10 + r.a) >= 0.8}
        assert {(r.a, r.b) for r in near_documents._similar(sets, pairs, 0.8).collect()} == expected


def test_line_similarity_is_exact():
    import pyarrow as pa
    lines = [prose(i, 30) for i in range(5)] + ["é 漢字 😀 ab", "漢", "", "abcde", "aaaaaaaaaa"]
    others = [edited(lines[0], [3]), lines[1], *lines[3:5], lines[2], "é 漢字 😀 abc", "漢", "", "abcdef", "aaaaab"]

    def runs(line):
        return {line[i:i + 5] for i in range(max(1, len(line) - 4))}

    got = repeated_lines._jaccard(pa.array(lines), pa.array(others))
    assert got.tolist() == [len(runs(a) & runs(b)) / len(runs(a) | runs(b)) for a, b in zip(lines, others)]


def test_a_line_repeated_often_does_not_hide_a_near_copy(spark):
    base = [prose(i, 200) for i in range(20)]
    copies = [f"{text} {' '.join([prose(100 + i, 10)] * 50)}" for i, text in enumerate(base)]
    got = {r.id: r.class_id for r in near_documents.near_duplicate_classes(table(spark, [*base, *copies])).collect()}
    assert got == {i: i % 20 for i in range(40)}


def test_dropping_near_copies_keeps_columns_and_one_of_each(spark):
    docs = table(spark, [prose(1, 50), prose(1, 50), None, None])
    kept = near_documents.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_prob_minhash_estimates_weighted_similarity():
    import numpy as np
    elements = np.array([1, 2, 3, 4, 1, 2, 3, 5], np.uint64)
    weights = np.array([1, 1, 2, 1, 1, 1, 2, 1], float)
    signature = near_documents.prob_minhash(elements, weights, np.repeat([0, 1], 4), 2, 4096)
    assert abs((signature[0] == signature[1]).mean() - 4 / 6) < 0.04


def test_lines_keep_their_first_occurrence(spark):
    a, b, c = (prose(i, 40) for i in (1, 2, 3))
    texts = [f"{a}\n{b}", f"{edited(b, [20], 'or')}\n{c}\nshort", f"{c}\n{c}\n\nshort", *ODD_TEXTS]
    got = {r.doc_id: r for r in repeated_lines.dedup_lines(table(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[0].n_removed == 0
    assert got[1].text == f"{c}\nshort" and (got[1].n_lines, got[1].n_removed) == (3, 1)
    assert got[2].text == "\nshort" and got[2].n_removed == 2
    assert [got[i + 3].text for i in range(len(ODD_TEXTS))] == ODD_TEXTS
    assert repeated_lines.dedup_lines(table(spark, texts).limit(0)).count() == 0


def test_lines_with_one_changed_character_go_even_without_spaces(spark):
    lines = [prose(i, 30).replace(" ", "")[:80] for i in range(40)]
    texts = ["\n".join(lines), "\n".join(f"{line[:4]}漢{line[5:]}" for line in lines)]
    got = {r.doc_id: r.n_removed for r in repeated_lines.dedup_lines(table(spark, texts)).collect()}
    assert got == {0: 0, 1: 40}


def test_leaks_are_found_inside_long_documents(spark):
    items = [prose(i, 30) for i in range(6)] + [None, "", "two words"]
    long = prose(99, 3_000)
    texts = [f"{long} {items[2].upper()} {long}", f"{long}, {edited(items[3], [0])}", f"{long} {' '.join(items[4].split()[:15])}",
             "Two words!", prose(50, 100), *ODD_TEXTS]
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.id, r.item_id): r.containment for r in benchmark_leaks.find_leaks(table(spark, texts), tests).collect()}
    assert got == {(0, 2): 1.0, (1, 3): 25 / 26, (3, 8): 1.0}
    assert benchmark_leaks.drop_leaks(table(spark, texts), tests).count() == len(texts) - 3
    assert benchmark_leaks.find_leaks(table(spark, texts), tests.limit(0)).count() == 0


def test_winnowing_finds_every_long_shared_run(spark):
    r = random.Random(5)
    shared = prose(7, fingerprints.SHINGLE_WORDS + fingerprints.WINDOW - 1)
    pairs = [(f"{prose(i, r.randint(0, 30))} {shared} {prose(i + 50, 9)}", f"{prose(i + 90, 9)} {shared}") for i in range(20)]
    df = spark.createDataFrame([*pairs, ("", ""), (None, "one")], "a string, b string")
    marks = [fingerprints.hashes(fingerprints.winnow(F.col(c))) for c in ("a", "b")]
    got = df.select(F.arrays_overlap(*marks).alias("met"), fingerprints.likeness(*marks).alias("like")).collect()
    assert all(g.met for g in got[:20]) and [g.like for g in got[20:]] == [1.0, 0.0]


def test_winnowing_prefers_the_rightmost_of_equal_hashes(spark):
    text = " ".join(["same"] * 20)
    [row] = spark.createDataFrame([(text,)], "t string").select(fingerprints.winnow(F.col("t")).alias("f")).collect()
    assert [m.position for m in row.f] == list(range(fingerprints.WINDOW - 1, 16))


def brute_force_repeats(texts):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        out.append((len(data), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), bytes(c for c, g in zip(data, gone) if not g)))
    return out


def test_repeated_passages_equal_brute_force(spark):
    r = random.Random(2)
    pool = [prose(i, 30) for i in range(8)] + ["ab" * 200, "é漢" * 60]
    texts = [" ".join(p[r.randrange(40):r.randrange(60, 400)] for p in r.choices(pool, k=3)) for _ in range(40)]
    texts += [texts[0], texts[1][:99], None, "", "z" * 500, "z" * 100]
    got = {r.id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_passages.remove_repeats(table(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force_repeats(texts)


def test_passages_across_blocks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK", 512)
    texts = [prose(3, 600), "start " + prose(3, 600), "k" * 1_500]
    batch = lambda t: __import__("pyarrow").RecordBatch.from_arrays([[1], [t]], ["key", "text"])
    for text in texts:
        covered = []
        for part in repeated_passages._marks(iter([batch(text)])):
            for place in part.column("place").to_pylist():
                at, low, high = place >> 16, place >> 8 & 255, place & 255
                covered += range(at + low - repeated_passages.LEFT, at + high - repeated_passages.LEFT + 1)
        assert sorted(set(covered)) == list(range(len(text) - 99))


def test_strict_spans_equal_plain_patterns():
    import re
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind, text):
        digits = [int(c) for c in text if c.isdigit()]
        if kind == "ip":
            return all(int(n) <= 255 for n in text.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    r = random.Random(1)
    for signs in ("ab@.- 1", "0123456789 -.+()", "a@.1-", "12. +("):
        for _ in range(5_000):
            text = "".join(r.choice(signs) for _ in range(r.randrange(45)))
            want = [(k, *m.span()) for k, p in plain.items() for m in re.finditer(p, text) if holds(k, m.group())]
            assert personal_data.strict_spans(text) == want, text


def test_every_document_has_a_row_and_spans_can_be_redacted(spark):
    # Made-up personal data.
    texts = ["mail ann@example.com or +1 (407) 555-0199", "host 10.0.0.1.", *ODD_TEXTS]
    found = personal_data.find_spans(table(spark, texts))
    assert found.select("id").distinct().count() == len(texts)
    spans = found.where("kind is not null").groupBy("id").agg(F.collect_list(F.struct("kind", "start", "end")).alias("spans"))
    clean = table(spark, texts).drop("id").join(spans, F.col("doc_id") == F.col("id")).select("doc_id", personal_data.redact(F.col("text"), F.col("spans")).alias("t"))
    got = dict(map(tuple, clean.collect()))
    assert got[0] == "mail [email] or [phone]" and got[1] == "host [ip]."


def test_spans_that_strict_forms_miss_are_added(spark):
    # Made-up personal data and part numbers.
    r = random.Random(8)
    texts = [f"call +1 ({r.randrange(200, 999)}) 555-{r.randrange(1000, 9999)} or mail {prose(i, 1)}@example.com today" for i in range(200)]
    texts += [f"part {r.randrange(10**8, 10**9)} of lot {r.randrange(10**7, 10**8)}" for _ in range(200)]
    texts += ["call (407) 555-0199 today", "mail ann [at] example [dot] com today"]
    added = personal_data.find_spans(table(spark, texts)).where("not strict").collect()
    assert {(s.id, s.kind, texts[s.id][s.start:s.end]) for s in added} == {
        (400, "phone", "(407) 555-0199"), (401, "email", "ann [at] example [dot] com")}


def test_numbers_that_only_look_like_phones_stay(spark):
    # Made-up phone and order numbers of the same form.
    r = random.Random(9)
    number = lambda: f"{r.randrange(200, 999)}-{r.randrange(200, 999)}-{r.randrange(1000, 9999)}"
    texts = [f"{prose(i, 3)}, call +1-{number()} today" for i in range(300)] + [f"{prose(i, 3)}, order {number()} was sent" for i in range(300)]
    hidden = [f"{prose(i, 3)}, call {number()} today" for i in range(40)]
    added = personal_data.find_spans(table(spark, texts + hidden)).where("not strict").collect()
    assert not [s for s in added if s.id < 600]
    assert len({s.id for s in added if s.kind == "phone"}) >= 36


def test_every_strict_span_is_an_example(spark):
    # Made-up addresses; each can be hidden in three ways.
    texts = [f"mail {'abcdefghij'[i % 10]}{i}@example.com today" for i in range(6_000)]
    rows = table(spark, texts).select("text")
    assert personal_data._hidden_examples(rows).count() == 3 * len(texts)


def test_spans_apart_from_others():
    r = random.Random(2)
    for _ in range(2_000):
        taken, spans = ([("k", s := r.randrange(30), s + r.randrange(1, 9)) for _ in range(r.randrange(6))] for _ in range(2))
        want = [s for s in spans if not any(t[1] < s[2] and s[1] < t[2] for t in taken)]
        assert personal_data.apart_from(taken, spans) == want


def test_language_of_held_out_texts(spark):
    # Made-up languages: each has its own syllables.
    def say(lang, seed):
        r = random.Random(seed)
        return " ".join(r.choice(["ka", "to", "mi"] if lang == "aa" else ["ber", "tos", "ung"]) + r.choice("aeiou") for _ in range(30))

    known = spark.createDataFrame([(say(lang, i), lang) for i in range(60) for lang in ("aa", "bb")] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = language.train(known)
    new = table(spark, [say(lang, i) for i in range(900, 920) for lang in ("aa", "bb")] + [None, "", "12 !"])
    got = sorted(map(tuple, language.identify(new, model).collect()))
    assert [g[1] for g in got] == ["aa", "bb"] * 20 + ["und"] * 3
    assert all(0 <= g[2] <= 1 for g in got) and got[-1][2] == 0.0
    assert language.keep_identified(new, model).count() == 40
    assert {r.lang for r in language.identify(new, language.train(known.limit(0))).collect()} == {"und"}


@pytest.mark.parametrize("url, host, path, rule", [
    ("https://WWW.Example.org/en/12?q=/es/", "www.example.org", "/en/12", "example.org/en/1"),
    ("http://example.org/es/", "example.org", "/es/", "example.org/es/"), ("http://badexample.org/es/", "badexample.org", "/es/", "org/"),
    ("http://example.org", "example.org", "", None), ("http://a.com/x#y", "a.com", "/x", None),
    ("no scheme", "", "", None), (None, "", "", None), ("x://h?a/b", "h", "", None)])
def test_url_parts_and_rules(spark, url, host, path, rule):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}
    df = spark.createDataFrame([(url,)], "url string").select(url_filter.host(F.col("url")).alias("host"), url_filter.path(F.col("url")).alias("path"))
    assert tuple(df.withColumn("hit", url_filter.matching_rule(rules)).select("host", "path", "hit.rule").first()) == (host, path, rule)


def test_trees_block_unwanted_sites(spark):
    r = random.Random(4)
    urls = [(f"http://{'spam-offers' if i % 4 == 0 else prose(i % 40, 1)}.example.com/{r.randrange(999)}?a=1", i % 4 == 0) for i in range(800)]
    known = spark.createDataFrame(urls[:600], "url string, unwanted boolean")
    new = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls[600:])] + [(998, None), (999, "")], "page_id long, url string")
    got = {r.id: r.verdict for r in url_filter.judge(new, {}, url_filter.UrlClassifier(known)).collect()}
    assert len(got) == 202
    assert sum((got[i] == "block") == bad for i, (_, bad) in enumerate(urls[600:])) >= 190


def test_sites_outside_the_training_sample_are_known_by_their_labels(spark):
    # Made-up sites whose URLs say nothing; each has 20 labelled URLs.
    urls = [(f"http://{prose(i, 2).replace(' ', '')}.org/{k:03}", i % 2 == 0) for i in range(400) for k in range(21)]
    known = spark.createDataFrame([u for i, u in enumerate(urls) if i % 21], "url string, unwanted boolean")
    new = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls) if i % 21 == 0], "page_id long, url string")
    got = url_filter.judge(new, {}, url_filter.UrlClassifier(known, sample_size=300)).collect()
    assert sum((r.verdict == "block") == urls[r.id][1] for r in got) >= 390
