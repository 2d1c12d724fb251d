"""The corpus operators on small tables with odd rows, against brute-force versions where these are short.

All texts, names and credentials here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from cityflow.llm.components import components
from cityflow.llm.decontamination import find_contamination
from cityflow.llm.extraction import extract_main_text
from cityflow.llm.fingerprints import chunks, edited, fingerprint_neighbours
from cityflow.llm.frames import word_count
from cityflow.llm.licences import TEXTS, known_licences, scan_licences, whole_licences
from cityflow.llm.mixing import mix_sources
from cityflow.llm.near_duplicates import _likely_among, near_duplicate_groups
from cityflow.llm.repeats import cut_out, passage_digests, passages, remove_repeated_passages
from cityflow.llm.sharding import shard_documents
from cityflow.llm.surrogates import replace_personal_data
from cityflow.llm.toxicity import bare_words, learn, score_toxicity

SCHEMA = "doc_id long, text string, source string, shard string, row string, id long"
WORDS = "river stone cloud window garden letter market silver winter bridge candle forest harbour island jacket kettle".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "ed"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, blank, very long and repeated texts, null sources, and columns named like the operators' own."""
    base = prose(1, 120)
    texts = [None, "", "  \n ", "one", base, base, base + " tail", base.upper(), prose(2, 20_000), prose(3, 40), "ÉÉ ß x\x1fy", prose(4, 300)]
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "x", "y", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_stable_and_slots_gapless(docs, empty):
    rows = shard_documents(docs.unionByName(docs), shards=4).collect()
    assert len(rows) == 24
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert all(r.grown_shard in (r.shard, 4) for r in rows)
    assert shard_documents(empty).count() == 0


def test_mix_meets_targets_and_repeats_itself(docs, empty):
    mixed = mix_sources(docs, word_count(F.col("text"))).select("row.doc_id", "source_size", "target", "size", F.size("places").alias("n"), "row.source")
    rows = mixed.collect()
    assert sorted(rows) == sorted(mixed.collect()) and len(rows) == 12
    total = sum(r.size for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(total)
    for source in {r.source for r in rows}:
        ours = [r for r in rows if r.source == source]
        assert ours[0].source_size == sum(r.size for r in ours)
        assert 0 <= ours[0].target - sum(r.size * r.n for r in ours) <= max(r.size for r in ours)
        assert ours[0].target <= 3 * ours[0].source_size and all(r.n <= 3 for r in ours)
    assert mix_sources(empty, word_count(F.col("text"))).count() == 0


def test_fingerprints_pair_each_text_with_the_next(docs, empty):
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = {r.doc_id: r for r in fingerprint_neighbours(docs).collect()}
    assert rows.keys() == text.keys()
    assert rows[4].fingerprint == rows[5].fingerprint and rows[5].near_next == 1.0
    assert rows[11].near_edited > 0.4 > rows[11].near_next
    assert edited("abcdef", "x") == "abcdx" and b"".join(chunks(text[8].encode())) == text[8].encode()
    assert fingerprint_neighbours(empty).count() == 0


def test_contamination_equals_brute_force(spark, docs, empty):
    passage = " ".join(prose(4, 300).split()[50:70])
    items = [(1, passage), (2, "one"), (3, None), (4, ""), (None, prose(9, 30)), (1, "No such words, here.")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = {r.row.doc_id: r for r in find_contamination(docs, bench).collect()}
    fold = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    wanted = {tuple(w[i : i + 13]) for _, t in items for w in [fold(t)] if w for i in range(max(len(w) - 12, 1))}
    for r in docs.collect():
        w = fold(r.text)
        hit = {j for n in {len(x) for x in wanted} for i in range(len(w) - n + 1) if tuple(w[i : i + n]) in wanted for j in range(i, i + n)}
        assert (rows[r.doc_id].n_words, rows[r.doc_id].n_hit) == (len(w), len(hit))
        assert rows[r.doc_id].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))
    assert rows[3]["items"] == ["2"] and rows[11]["items"] == ["1"]
    assert find_contamination(empty, bench).count() == 0 and find_contamination(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_near_duplicates_equal_brute_force(spark, docs, empty):
    def sets(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()

    rng, texts = random.Random(5), {r.doc_id: r.text for r in docs.collect()}
    for i in range(100, 180):  # many edited copies of one text, so that its runs are frequent
        words = prose(77, 150).split()
        for _ in range(rng.randrange(8)):
            words[rng.randrange(150)] = rng.choice(WORDS)
        texts[i] = " ".join(words)
    top = {i: i for i in texts}
    for i in texts:
        for j in texts:
            a, b = sets(texts[i]), sets(texts[j])
            if j < i and a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(top[i], top[j]), min(top[i], top[j])
                top = {k: new if v == old else v for k, v in top.items()}
    found = near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.id: r.component_id for r in found} == top
    assert {r.id: r.n_shingles for r in found} == {i: len(sets(t)) for i, t in texts.items()}
    assert near_duplicate_groups(empty).count() == 0


def test_only_texts_to_compare_are_moved(spark):
    """Of 20,000 texts, those of about 300 candidates are all kept, and hardly any other is."""
    docs = spark.range(-10_000, 10_000).select("id", F.lit("text").alias("body"))
    wanted = {i * i * (-1) ** i for i in range(100)} | set(range(-200, 0))
    left = [r.id for r in _likely_among(docs, spark.createDataFrame([(i,) for i in wanted], "node long")).collect()]
    assert wanted <= set(left) and len(left) == len(set(left)) < len(wanted) + 10
    assert _likely_among(docs, spark.createDataFrame([], "node long")).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(90, 90), (80, 70)], "a long, b long")
    assert {(r.node, r.component) for r in components(edges).collect()} == {(i, 0) for i in range(51)} | {(90, 90), (80, 70), (70, 70)}


def test_repeated_lines_keep_the_first(spark, empty):
    line = "this line of seven words comes back"
    df = spark.createDataFrame([(2, f"new\n{line.upper()}\nend"), (1, f"{line}\nsome"), (3, None), (4, ""), (5, line)], "doc_id long, text string")
    rows = {r.row.doc_id: r for r in remove_repeated_passages(df).collect()}
    assert {i: r.kept for i, r in rows.items()} == {1: f"{line}\nsome", 2: "new\nend", 3: None, 4: "", 5: ""}
    assert [tuple(x) for x in rows[2].removed] == [(4, 4 + len(line), 1)]
    assert remove_repeated_passages(empty).count() == 0


def test_repeated_passages_go_from_lines_that_differ(spark):
    """One passage stands in many lines, each with its own words around it; the result equals a reading in order."""
    shared = ". ".join(prose(50 + i, 14) for i in range(5)) + ". "
    texts = {i: f"{prose(100 + i, 20)}. {shared}{prose(200 + i, 9)}?! {prose(300 + i, 15)}\n{prose(i % 3, 8)}" for i in range(12)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r.row.doc_id: r for r in remove_repeated_passages(df).collect()}
    seen, places = {}, []
    for i, text in texts.items():
        for digest, start, end in passage_digests(text, 5):
            if digest in seen:
                places.append((i, start, end, seen[digest]))
            seen.setdefault(digest, i)
    assert sorted((i, *x) for i, r in rows.items() for x in r.removed) == places
    assert rows[0].kept == texts[0] and all(shared not in rows[i].kept and len(rows[i].kept) > 200 for i in range(1, 12))


def test_passages_of_a_text_are_hashed_once(spark):
    """A text is read once for its passages and once for the result, however often the passages are looked up."""
    reads = spark.sparkContext.accumulator(0)

    def read(text):
        reads.add(1)
        return text

    texts = [(i, f"{prose(i, 20)}. {prose(7, 20)}.") for i in range(40)]
    df = spark.createDataFrame(texts, "doc_id long, text string").withColumn("text", F.udf(read)("text"))
    rows = remove_repeated_passages(df).select("row.doc_id", "kept").collect()
    assert sum(r.kept == texts[r.doc_id][1] for r in rows) == 1 and reads.value <= 2 * len(texts)


def test_passages_are_found_whatever_stands_before_them(spark):
    """Sentences of seven words after one and after two others, unmarked words, short lines and unspaced scripts."""
    sentences = " ".join(f"{prose(400 + i, 7)}." for i in range(6))
    unmarked, chinese = prose(500, 60), "河边的石头很多而且每一块都有自己的颜色和形状。我们在花园里看见了许多云和窗户还有一封很长的信。"
    first = f"{prose(1, 7)}. {sentences}\n{prose(2, 9)} {unmarked}\nAll rights reserved.\n}}\n云很多。{chinese}"
    second = f"{prose(3, 7)}. {prose(4, 7)}. {sentences}\n{prose(5, 14)} {unmarked} {prose(6, 5)}\nAll rights reserved.\n}}\n窗户。{chinese}"
    df = spark.createDataFrame([(1, first), (2, second)], "doc_id long, text string")
    rows = {r.row.doc_id: r.kept for r in remove_repeated_passages(df).collect()}
    assert rows[1] == first
    assert rows[2] == f"{prose(3, 7)}. {prose(4, 7)}. \n{prose(5, 14)}  {prose(6, 5)}\n}}\n窗户。"


def test_passages_make_up_their_line():
    for line in ("", " ", "...", "a. b", f"{prose(1, 30)}. {prose(2, 3)}", "." * 200_000 + "x", f"{prose(3, 13)}.\r"):
        assert "".join(line[a:b] for a, b, _ in passages(line)) == line
    assert cut_out("ab cd\nef", [(0, 5)]) == "ef" and cut_out("ab cd\n\nef", [(0, 3)]) == "cd\n\nef"


def test_licences_by_whole_text_and_by_line(spark, empty):
    mit = "Copyright (c) 2020 Some Body\n\n" + TEXTS["MIT"].replace("sublicense", "sub-license").lower()
    df = spark.createDataFrame([(1, mit), (2, "text\nReleased under the MIT Licence\nmore"), (3, None), (4, "")], "doc_id long, text string")
    rows = {r.doc_id: (r.licence, r.notices) for r in scan_licences(df, known_licences(spark)).collect()}
    assert rows == {1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, [])}
    assert scan_licences(empty, known_licences(spark)).count() == 0


def test_long_licences_headers_and_wrapped_notices(spark):
    whole = whole_licences()
    header = '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file'
    wrapped = "/*\n * This work is licensed under the GNU General\n * Public License, version 3.\n *\n * More text.\n */"
    texts = [t.upper() for _, t in whole] + [header, wrapped]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in scan_licences(df, known_licences(spark)).collect()}
    assert [rows[i].licence for i in range(len(whole))] == [name for name, _ in whole]
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "MPL-2.0"} <= {name for name, _ in whole}
    assert rows[len(whole)].notices == ["Apache-2.0"] and rows[len(whole) + 1].notices == ["GPL-3.0"]


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div>"
        "<article><h1>Head &amp; line</h1><p>One <b>two<br>three<p>Four&nbsp; five<div id=comments>Nice!</div></article><footer>End</footer>"
    )
    plain = [f"<body><div>Our site</div><div>Story {i}</div><p>Text {i * 7}</p></body>" for i in range(4)]
    rows = [(0, "http://a/x", page), (1, None, None), (2, "http://a/y", ""), (3, "http://a/z", "<p")]
    df = spark.createDataFrame(rows + [(10 + i, "http://b/", p) for i, p in enumerate(plain)], "page_id long, url string, html string")
    texts = {r.row.page_id: r.text for r in extract_main_text(df).collect()}
    assert texts[0] == "Head & line\n\nOne two three\n\nFour five" and texts[1] == texts[2] == texts[3] == ""
    assert texts[12] == "Story 2\n\nText 14"
    assert extract_main_text(df.limit(0)).count() == 0


def test_surrogates_keep_kind_and_references(spark, empty):
    text = "Write to Frau Erika Beispiel, ann.b@mail.example.com or +1 (555) 010-9999; again ann.b@mail.example.com. 4111 1111 1111 1111"
    df = spark.createDataFrame([(1, text), (2, "From ann.b@mail.example.com"), (3, None), (4, "nothing")], "doc_id long, text string")
    rows = {r.row.doc_id: r for r in replace_personal_data(df, "made-up key").collect()}
    kinds = [x.kind for x in rows[1].replaced]
    assert kinds == ["woman", "email", "phone", "email", "card"]
    names = [x.surrogate for x in rows[1].replaced]
    assert names[1] == names[3] == rows[2].replaced[0].surrogate and rows[2].clean == f"From {names[1]}"
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", names[2]) and not any(x in rows[1].clean for x in ("Erika", "ann.b", "010-9999"))
    digits = [int(c) for c in names[4] if c.isdigit()][::-1]
    assert sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert (rows[3].clean, rows[4].clean) == (None, "nothing")
    assert replace_personal_data(empty, "made-up key").count() == 0


def test_secrets_in_capitals_and_further_mentions_of_a_person_are_replaced(spark):
    """The credentials and people are made up."""
    texts = [
        'TOKEN = "9233A8EC00FF11AA" and Api_Key: zz11yy22xx33ww44',
        "Frau Erika Beispiel and Herr Adam Beispiel came. Erika Beispiel spoke; Beispiel, Erika. Herr Beispiel left Beispielstadt.",
        "HERR ADAM BEISPIEL CAME. MS WORD FILES",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.row.doc_id: r for r in replace_personal_data(df, "made-up key").collect()}
    assert re.fullmatch(r'TOKEN = "(?!9233A8EC)[0-9A-Z]{16}" and Api_Key: (?!zz11)[0-9a-z]{16}', rows[0].clean)
    her, him = (next(r.surrogate for r in rows[1].replaced if r.kind == kind) for kind in ("woman", "man"))
    given, family = her.split()
    assert rows[1].clean == f"Frau {her} and Herr {him} came. {her} spoke; {family}, {given}. Herr {him.split()[1]} left Beispielstadt."
    assert rows[2].clean == f"HERR {him.upper()} CAME. MS WORD FILES"


def test_people_without_titles_accounts_and_short_passwords_are_replaced(spark):
    """The people, accounts and credentials are made up."""
    texts = [
        "Mail jo@mail.smithfamily.com now",
        "John Smith met Mr. Jean-Luc Picard and Frau Eva Müller-Lüdenscheidt. Smith left. FRAU EVA MÜLLER-LÜDENSCHEIDT",
        "Call 555-010-9999 or (555) 010-9998; password: hunter2, password: required",
        "Pay to DE89 3704 0044 0532 0130 00 or GB29NWBK60161331926819.",
        "The Saint Lawrence River and New York City, version 10.20.30, 2020-10-1000",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.row.doc_id: r for r in replace_personal_data(df, "made-up key").collect()}
    assert re.fullmatch(r"Mail [a-z]{2}@[a-z]{4}\.[a-z]{11}\.com now", rows[0].clean) and "smithfamily" not in rows[0].clean
    assert [x.kind for x in rows[1].replaced] == ["man", "man", "woman", "man", "woman"]
    assert not re.search("Smith|Jean|Luc|Picard|Eva|(?i:müller|lüdenscheidt)", rows[1].clean)
    john, _, eva = (x.surrogate for x in rows[1].replaced[:3])
    assert rows[1].clean.endswith(f"{john.split()[1]} left. FRAU {eva.upper()}")
    assert re.fullmatch(r"Call \d{3}-\d{3}-\d{4} or \(\d{3}\) \d{3}-\d{4}; password: [a-z]{6}\d, password: required", rows[2].clean)
    assert not re.search("010-999|hunter", rows[2].clean)
    accounts = [x.surrogate.replace(" ", "") for x in rows[3].replaced]
    assert [a[:2] for a in accounts] == ["DE", "GB"] and "3704" not in rows[3].clean and "NWBK" not in rows[3].clean
    assert all(int("".join(str(int(c, 36)) for c in a[4:] + a[:4])) % 97 == 1 for a in accounts)
    assert rows[4].clean == texts[4]


def test_toxic_words_are_learnt_through_gaps():
    rng = random.Random(3)
    make = lambda i, bad: prose(i, 40) + (" " + rng.choice(["blorgface", "snarfwit"]) if bad else "")
    labels = [i % 4 == 0 for i in range(400)]
    model = learn([make(i, y) for i, y in enumerate(labels)], [int(y) for y in labels])
    held = [i % 2 == 0 for i in range(100)]
    scores = model.score([bare_words(make(1000 + i, y)) for i, y in enumerate(held)])
    assert [s >= 0.5 for s in scores] == held
    odd = model.score([bare_words("you blor.gface"), bare_words("a river garden"), bare_words(None)])
    assert odd[0] > odd[1] and 0 <= odd[2] <= 1
    assert learn([], []).score([set()])[0] <= 0.5


def test_scores_come_from_texts_alone(spark, empty):
    """The documents have columns named like those of the labels; some texts are null, empty or very long."""
    make = lambda i: prose(i, 60) + (" you moronic fool" if i % 3 == 0 else "")
    rows = [(i, make(i), "a", i % 2, "b") for i in range(300)] + [(900, None, "a", 1, "b"), (901, "", "a", 1, "b"), (902, prose(5, 30_000), "a", 1, "b"), (None, make(0), "a", 0, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, marked string, toxic int, mark string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(902, 0), (None, 1), (5, None)], "doc_id long, toxic int")
    scores = {r.row.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (i % 3 == 0) for i in range(200, 300))
    assert scores[900] == scores[901] < 0.5 and scores[902] < 0.5 and scores[None] >= 0.5
    assert score_toxicity(empty, labels).count() == 0
    assert all(r.score <= 0.5 for r in score_toxicity(docs, labels.limit(0)).collect())
