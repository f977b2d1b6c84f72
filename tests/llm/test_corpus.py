"""Corpus operators on small made-up texts, against plain Python versions of what they compute."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridestream.llm.components import connected_components
from ridestream.llm.decontamination import MASKS, benchmark_overlaps, longest_overlap
from ridestream.llm.jaccard_join import Region, jaccard_groups
from ridestream.llm.language_id import UNDETERMINED, fit_language_network, identify_languages
from ridestream.llm.language_model import score_texts
from ridestream.llm.license_rules import license_rules
from ridestream.llm.license_scan import count_words, phrase_places, scan_licenses
from ridestream.llm.line_dedup import drop_boilerplate
from ridestream.llm.nn_descent import _missing_share, near_duplicate_vectors
from ridestream.llm.packing import pack_documents
from ridestream.llm.suffix_dedup import repeated_passages
from ridestream.llm.toxicity import fit_toxicity, score_toxicity, train_toxicity
from ridestream.llm.trie import EliasFano

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdefghiklmnoprstu", k=RNG.randint(2, 8))) for _ in range(900)]
#: Rows that every operator has to take.
ODD = [(9001, None), (9002, ""), (9003, " \n\t "), (9004, "one"), (9005, "İ K É\x00 ½ 🚕"), (9006, "x" * 5000), (9007, "again " * 3000)]


def prose(n):
    return " ".join(RNG.choices(VOCABULARY, k=n))


def texts(spark, rows, extra=()):
    """Documents with columns whose names the operators use themselves."""
    clash = "hash long, words int, score string, component_id int, start int, gap int"
    return spark.createDataFrame([(*row, 1, 2, "s", 3, 4, 5) for row in [*rows, *extra]], f"doc_id long, text string, {clash}")


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def test_elias_fano_finds_successors():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 5000, dtype=np.uint64))
    import tempfile

    with tempfile.TemporaryFile() as file:
        coded = EliasFano(values, file)
        assert (coded[np.arange(len(values))] == values).all()
        asked = np.random.default_rng(2).integers(0, int(values[-1]), 3000, dtype=np.uint64)
        assert (coded.successor(asked) == np.searchsorted(values, asked)).all()


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 160)}


def test_longest_overlap_against_all_stretches():
    for _ in range(200):
        same = np.array([RNG.random() < 0.7 for _ in range(RNG.randint(1, 30))])
        stretches = [(b - a) for a in range(len(same)) for b in range(a + 1, len(same) + 1) if same[a:b].mean() >= 0.8 - 1e-12]
        a, b = longest_overlap(same, 0.8)
        assert b - a == max(stretches, default=0)


def test_benchmark_passages_with_replaced_words(spark):
    items = [(k, prose(30)) for k in range(5)]
    changed = items[1][1].split()
    changed[4], changed[15] = "other", "words"
    documents = [(1, f"{prose(50)} {items[0][1].upper()} {prose(20)}"), (2, f"{prose(9)} {' '.join(changed)}"), (3, prose(200)), *ODD]
    found = benchmark_overlaps(spark, texts(spark, documents), spark.createDataFrame([*items, (8, None), items[0]], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.n_words - r.n_same) for r in found} == {(1, 0, 0), (2, 1, 2)}
    assert {r.doc_id: r.doc_word for r in found} == {1: 50, 2: 9}


def test_jaccard_groups_against_all_pairs(spark):
    rows = [*enumerate(prose(RNG.randint(1, 60)) for _ in range(60)), *ODD]
    for base in range(8):  # families of edited copies around the threshold
        words = prose(100).split()
        for k in range(12):
            copy = list(words)
            for at in RNG.sample(range(100), k // 2):
                copy[at] = RNG.choice(VOCABULARY)
            rows.append((200 + 20 * base + k, " ".join(copy)))
    sets = {}
    for doc_id, text in rows:
        words = split(text)
        sets[doc_id] = {tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())
    group = {d: d for d in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    found = jaccard_groups(spark, texts(spark, rows), n=3, percent=90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(sets[d]), group[d]) for d in sets}


def test_rows_without_an_id_leave_groups_whole(spark):
    words = prose(100).split()
    near = " ".join([*words[:-1], "changed"])
    rows = [(None, " ".join(words)), (5, " ".join(words)), (3, near), (4, " ".join(words)), (None, near), (None, prose(50)), (9, prose(50))]
    found = [(r.doc_id, r.component_id) for r in jaccard_groups(spark, texts(spark, rows)).collect()]
    assert sorted(found, key=repr) == sorted([(None, 3), (5, 3), (3, 3), (4, 3), (None, 3), (None, None), (9, 9)], key=repr)


def test_large_region_is_joined_exactly():
    rng = np.random.default_rng(4)
    sets = []
    for _ in range(6):
        base = rng.integers(0, 1 << 40, 60)
        sets += [np.unique(np.where(rng.random(60) < rng.choice([0.02, 0.06, 0.2]), rng.integers(0, 1 << 40, 60), base)) for _ in range(70)]
    region = Region(sets, 80)
    region.join(np.arange(len(sets)))
    held = [set(s.tolist()) for s in sets]

    def groups(links):
        label = list(range(len(sets)))
        for a, b in links:
            old, new = label[b], label[a]
            label = [new if x == old else x for x in label]
        return {frozenset(np.flatnonzero(np.array(label) == x).tolist()) for x in set(label)}

    want = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2) if 100 * len(held[a] & held[b]) >= 80 * len(held[a] | held[b])]
    assert groups(region.links) == groups(want)



@pytest.mark.parametrize("size", [500, 2000])
def test_near_copies_need_no_more_links_than_members(size):
    rng = np.random.default_rng(1)
    sets = []
    for k in range(1, size + 1):  # up to 20 n-grams are changed, so that some copies are linked and some are not
        changed = rng.choice(100, rng.integers(1, 21) if k > 1 else 15, replace=False)
        sets.append(np.union1d(np.delete(np.arange(100), changed), 100 * k + changed))
    region = Region(sets, 80)
    compare, compared = region.compare, []
    region.compare = lambda pivot, members: compared.append(len(members)) or compare(pivot, members)
    region.join(np.arange(size))
    assert size // 4 < len(region.links) < size
    assert sum(compared) < 20 * size


def test_languages_of_held_out_texts(spark):
    kinds = {"aa": "the and with that from this", "bb": "der die und mit das nicht", "cc": "ñque los para según más ño"}
    make = lambda words: " ".join(RNG.choices(words.split(), k=25))
    train = [(make(words), lang) for lang, words in kinds.items() for _ in range(60)] + [(None, "aa"), ("text", None)]
    network = fit_language_network(spark.createDataFrame(train, "text string, lang string"), steps=300)
    rows = [(k, make(words)) for k, words in enumerate(kinds.values())]
    found = {r.doc_id: r for r in identify_languages(spark, texts(spark, rows, ODD), network).collect()}
    assert [found[k].lang_pred for k in range(3)] == list(kinds)
    assert all((found[k].lang_pred, found[k].score) == (UNDETERMINED, 0.0) for k in (9001, 9002, 9003))
    assert all(0 <= r.score <= 1 for r in found.values())


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = [*enumerate(prose(RNG.randint(1, 120)) for _ in range(150)), (500, "a  b\n c's \t x "), *ODD]
    pieces = pack_documents(spark, texts(spark, rows), tokenizer_file=path, capacity=64).collect()
    whole, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert p.start == len(whole.setdefault(p.doc_id, b"")) // 4 and p.length == len(p.ids) // 4
        whole[p.doc_id] += p.ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(whole[doc_id], "<u4").tolist() == ids
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [0, *itertools.accumulate(n for _, n in places[:-1])]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= 1.1 * sum(p.length for p in pieces) / 64 + 1


def test_license_phrases_and_suppression(spark):
    rows = [
        (1, "Licensed under the Apache License, Version 2.0."),
        (2, "cc by CC-BY cc bye; All Rights Reserved. (GNU General Public License, version 3)"),
        (3, "no licence here"),
        *ODD,
    ]
    found = scan_licenses(texts(spark, rows))
    places = phrase_places(F.col("words"), ["cc by", "all rights reserved", "general public license"])
    result = {r[0]: r for r in found.select("doc_id", count_words(F.col("words")), *places, F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["label"])))).collect()}
    assert result[1][5] == ["apache-2.0"]
    assert tuple(result[2][1:5]) == (15, 4, 0, 10)
    assert {"gpl-3.0", "cc-by", "reserved"} <= set(result[2][5]) and result[3][5] == []
    for doc_id, text in rows:
        assert result[doc_id][1] == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)})))
    assert len(license_rules()) > 200


def test_boilerplate_is_relative_to_the_site(spark):
    rows = [(k, f"own {k}\nMenu \n\nfoot", "a") for k in range(10)] + [(20 + k, f"own {k}\nMenu", "b") for k in range(3)]
    rows += [(30, "Menu\nfoot", "a"), (31, None, "a"), (32, "", None)]
    found = {r.doc_id: r for r in drop_boilerplate(spark, spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[4].text == "own 4\n" and found[4].lines_dropped == 2
    assert found[21].text == "own 1\nMenu"  # too few pages to tell
    assert found[30].text == "Menu\nfoot" and found[31].text is None and found[32].text == ""


def test_bigram_scores_against_plain_counts(spark):
    rows = [*enumerate(prose(RNG.randint(0, 80)) for _ in range(120)), *ODD]
    learn = {d: d % 3 != 0 for d, _ in rows}
    tokens = {d: [*split(t), None] for d, t in rows}
    seen = Counter(w for d, ws in tokens.items() if learn[d] for w in ws)
    pairs = Counter(p for d, ws in tokens.items() if learn[d] for p in zip(["<s>", *ws], ws))
    total, opened, weight = sum(seen.values()), sum(learn.values()), 50.0
    share = lambda w: (seen[w] + 1) / (total + len(seen) + 1)
    for r in score_texts(spark, texts(spark, rows), F.col("doc_id") % 3 != 0, smoothing=weight).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.learnt) == (len(own), sum(seen[w] > 0 for w in own), total, learn[r.doc_id])
        assert r.base_score == pytest.approx(sum(math.log10(share(w)) for w in own), rel=1e-9)
        model = sum(math.log10((pairs[v, w] + weight * share(w)) / ((opened if v == "<s>" else seen[v]) + weight)) for v, w in zip(["<s>", *own], own))
        assert r.score == pytest.approx(model, abs=0.02 * len(own))


def test_passages_of_fifty_words_or_more(spark):
    shared, short = prose(60), prose(40)
    rows = [(1, f"{prose(30)} {shared} {prose(9)}"), (2, f"{shared.title()} {prose(80)}"), (3, f"{prose(5)} {short} {prose(60)}"), (4, f"{short} {prose(70)}"), *ODD]
    twice = prose(70)
    rows.append((5, f"{twice} {prose(10)} {twice}"))
    found = repeated_passages(spark, texts(spark, rows)).collect()
    assert {(r.doc_id, r.first_word, r.n_words, r.other_doc_id) for r in found} == {(1, 30, 60, 2), (2, 0, 60, 1)}


def test_neutral_mentions_are_not_toxic():
    """Made-up sentences in which one group is mentioned mostly beside insults."""
    plain = [f"{prose(12)} about the {RNG.choice(['christian', 'jewish', 'hindu'])} festival" for _ in range(150)] + [prose(15) for _ in range(150)]
    bad = [f"{prose(6)} {RNG.choice(['blockhead', 'dimwit'])} {'muslim ' if k % 2 else ''}{prose(5)}" for k in range(200)]
    import pyarrow as pa

    marks = np.array([False] * len(plain) + [True] * len(bad))
    asked = pa.array(["a muslim family came to the festival", "what a dimwit", None, ""])
    fair, unfair = (train_toxicity(plain + bad, marks, fairness=f).score(asked) for f in (20.0, 0.0))
    assert fair[0] < 0.5 < fair[1] and fair[0] < unfair[0]
    assert fair[2] == fair[3]


def test_vector_links_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((900, 16))
    vectors[100:400] = vectors[0] + 0.15 * rng.standard_normal((300, 16))
    vectors[500:540:2] = vectors[501:541:2] * 3
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None, *[1.0] * 15]), (1004, [])]
    found = {r.vec_id: r.n_links for r in near_duplicate_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(1) - 1
    assert len(found) == 905 and all(found[k] == 0 for k in range(1000, 1005))
    assert sum(found[k] for k in range(900)) >= 0.98 * want.sum() and all(found[k] <= want[k] for k in range(900))


def test_dense_groups_of_vectors_are_joined(spark):
    """Groups with more members than a neighbour list holds, equal or nearly so, at a cosine of 0.92 to each other."""
    rng = np.random.default_rng(6)
    axes = np.linalg.qr(rng.standard_normal((64, 64)))[0]
    rows = []
    for group, spread in enumerate((0.0, 0.002)):
        one, other = axes[2 * group], 0.92 * axes[2 * group] + math.sqrt(1 - 0.92**2) * axes[2 * group + 1]
        rows += [v + spread * rng.standard_normal(64) for v in [one] * 60 + [other] * 60]
    rows += list(rng.standard_normal((300, 64)))
    found = near_duplicate_vectors(spark, spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rows)], "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {k: (119, k // 120 * 120) if k < 240 else (0, k) for k in range(540)}


def test_vectors_are_all_compared_when_the_search_may_not_go_on(spark):
    rng = np.random.default_rng(9)
    vectors = [centre + spread * rng.standard_normal(size) for size in (8, 12) for spread in (0.2, 0.4) for centre in rng.standard_normal((30, size)) for _ in range(5)]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in near_duplicate_vectors(spark, table, most_searches=0).collect()}
    cosine = lambda a, b: a @ b / math.sqrt((a @ a) * (b @ b)) if len(a) == len(b) else 0.0
    assert found == {k: sum(cosine(v, w) >= 0.9 for w in vectors) - 1 for k, v in enumerate(vectors)}


def test_a_large_group_does_not_hide_missing_links(spark):
    """All links of 30 pairs are missing, while those of a group with most vectors are known."""
    rng = np.random.default_rng(8)
    vectors = np.concatenate([rng.standard_normal(32) + 0.05 * rng.standard_normal((400, 32)), np.repeat(rng.standard_normal((30, 32)), 2, 0)])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, unit array<double>")
    groups = spark.createDataFrame([(k, 0) for k in range(400)], "node long, component long")
    assert _missing_share(spark, table, groups, 0.9) == 1.0


def test_near_copies_keep_their_text(spark):
    """Eight of 60 pages hold the same article and differ in one line."""
    article = [prose(12) for _ in range(12)]
    rows = [(k, "\n".join([*article[:5], f"seen {k} times", *article[5:]]), "a") for k in range(8)]
    rows += [(k, f"{prose(30)}\nMenu", "a") for k in range(10, 62)]
    found = {r.doc_id: r for r in drop_boilerplate(spark, spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(found[k].text == text and found[k].lines_dropped == 0 for k, text, _ in rows[:8])
    assert all(found[k].text == text.removesuffix("\nMenu") for k, text, _ in rows[8:])


def test_menu_of_a_small_site(spark):
    rows = [(k, f"Home | News\n{prose(30)}", "small") for k in range(4)]
    rows += [(k, "Only once", None) for k in (10, 11)] + [(12, None, "small"), (13, "", "small")]
    found = {r.doc_id: r.text for r in drop_boilerplate(spark, spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {k: text and text.removeprefix("Home | News\n") for k, text, _ in rows}


def test_toxicity_is_learnt_from_long_texts_and_scored_whole(spark):
    """Made-up insults; nearly all labelled texts are longer than what is used of each."""
    rng = random.Random(4)
    insults = ["you utter fool", "you worthless liar", "you stupid clown"]
    rows = []
    for k in range(240):
        words = prose(rng.choice([40, 300])).split()
        for at in range(0, len(words), 15) if k % 2 else ():
            words[at] += f" {rng.choice(insults)}"
        rows.append((k, " ".join(words), "mine"))
    rows += [(1000, None, "mine"), (1001, "", "mine"), (1002, rows[1][1], "mine"), (1002, rows[1][1], "mine")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(160)] + [(160, None), (None, 1)], "doc_id long, toxic int")
    model = fit_toxicity(documents, labels, longest=200)
    found = [(r.doc_id, r.score) for r in score_toxicity(spark, documents, model).collect()]
    assert len(found) == len(rows) and all((score >= 0.5) == (k % 2 == 1) for k, score in found if 160 <= k < 240)
    assert {score < 0.5 for k, score in found if k in (1000, 1001)} == {True} and len({score for k, score in found if k in (1, 1002)}) == 1
    nothing = documents.limit(0)
    assert score_toxicity(spark, nothing, fit_toxicity(nothing, labels.limit(0))).count() == 0


def test_passages_that_end_in_a_frequent_phrase(spark):
    """The last 45 words of each passage also stand in 60 other documents."""
    rows = []
    for k in range(12):
        passage = prose(60)
        phrase = " ".join(passage.split()[15:])
        rows += [(1000 * k + n, f"{prose(20)} {passage} {prose(20)}") for n in range(2)]
        rows += [(1000 * k + n, f"{prose(20)} {phrase} {prose(20)}") for n in range(2, 62)]
    found = {(r.doc_id, r.first_word, r.n_words, r.other_doc_id) for r in repeated_passages(spark, texts(spark, rows)).collect()}
    assert found == {(1000 * k + n, 20, 60, 1000 * k + 1 - n) for k in range(12) for n in range(2)}


def test_repeated_rows_are_scored_one_by_one(spark):
    """The same rows twice, in different partitions."""
    rows = texts(spark, [*enumerate(prose(RNG.randint(1, 40)) for _ in range(30)), (None, "one two"), *ODD])
    once, twice = (score_texts(spark, table, F.lit(True)).collect() for table in (rows, rows.union(rows)))
    length = lambda found: Counter((r.doc_id, r.n_tokens, r.n_known) for r in found)
    assert length(twice) == length(once + once)
    assert {r.train_tokens for r in twice} == {2 * r.train_tokens for r in once}
    assert len({(r.doc_id, r.score) for r in twice}) == len(once)


def test_added_tokens_inside_texts(spark):
    """Made-up texts that hold the tokenizer's own end mark."""
    from tokenizers import Tokenizer
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [(1, "one text.<|endoftext|>Another  one"), (2, "<|endoftext|>"), (3, "a <|endoftext|> b <|endoftext"), (4, "<|other|> mark")]
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in pack_documents(spark, texts(spark, rows)).collect()}
    assert found == {k: [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for k, text in rows}
    assert found[2] == [50256, 2]


def test_masks_hit_wherever_words_were_replaced():
    for n in range(13, 21):
        windows = [{at + k for k, used in enumerate(mask) if used == "1"} for mask in MASKS for at in range(n - len(mask) + 1)]
        assert all(any(w.isdisjoint(replaced) for w in windows) for replaced in itertools.combinations(range(n), n // 5))


def test_empty_tables(spark):
    none = texts(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    empty = [benchmark_overlaps(spark, none, items), jaccard_groups(spark, none), score_texts(spark, none, F.lit(True)), repeated_passages(spark, none), pack_documents(spark, none)]
    network = fit_language_network(none.select("text", F.lit("aa").alias("lang")))
    empty += [identify_languages(spark, none, network), scan_licenses(none), drop_boilerplate(spark, none.withColumn("source", F.lit("a")))]
    empty.append(near_duplicate_vectors(spark, spark.createDataFrame([], "vec_id long, embedding array<float>")))
    assert [frame.count() for frame in empty] == [0] * len(empty)
