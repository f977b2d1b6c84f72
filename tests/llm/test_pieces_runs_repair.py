"""SentencePiece ids, periodic runs and conversation repair, against the library itself and plain Python versions.

All texts and chat turns are made up for the tests.
"""

import heapq
import random
import re

import numpy as np
import pytest

from ridestream.llm.conversation_repair import cheapest_edits, repair_conversations
from ridestream.llm.periodic_runs import collapse_runs, lyndon_lengths, runs
from ridestream.llm.piece_tokens import WordTable, decode_ids, encode_texts, marked_words, model_bytes

RNG = random.Random(11)
CLASH = "ids string, decoded int, runs int, turns int, gaps string"
ODD_TEXTS = [None, "", " ", "   ", "a", " a ", "a  b\n c\t", "▁", "x▁ ▁y", "<s> </s> <0x0A>", "\x00 ½ 🚕İ", "x" * 9000, "again " * 2000, "a", "a"]


def table(spark, rows):
    """Texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "s", 1, 2, 3, "t") for row in rows], f"doc_id long, text string, {CLASH}")


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model_bytes())


def test_words_encoded_apart_give_the_ids_of_the_whole_text(library):
    texts = ["".join(RNG.choices(" ▁ab\n\tİ🚕.<s>é", k=RNG.randint(0, 40))) for _ in range(3000)]
    words = WordTable(model_bytes())
    for text in texts:
        words.learn({*marked_words(text)})
        assert np.frombuffer(b"".join(words[word] for word in marked_words(text)), np.int32).tolist() == library.encode(text)


def test_encode_and_decode_tables(spark, library):
    rows = [*enumerate(ODD_TEXTS), (3, "twice"), (None, "no id")]
    encoded = encode_texts(spark, table(spark, rows))
    found = decode_ids(spark, encoded).collect()
    wanted = [(k, library.encode(text or ""), library.decode(library.encode(text or "")) if text else "") for k, text in rows]
    assert sorted(map(repr, wanted)) == sorted(repr((r.doc_id, r.ids, r.decoded)) for r in found)
    assert encode_texts(spark, table(spark, [])).count() == 0


def plain_runs(words, min_words, min_exponent):
    """Every stretch with its smallest period, by trying all periods."""
    found = {}
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_words, min_exponent * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def periodic_words():
    words = [RNG.choice("abcdefg"[: RNG.randint(1, 7)]) for _ in range(RNG.randint(0, 40))]
    if RNG.random() < 0.6:
        root = words[: RNG.randint(1, 6)]
        words = words[6:15] + root * RNG.randint(1, 7) + root[: RNG.randint(0, 5)] + words[15:]
    return words


def test_lyndon_words_against_compared_suffixes():
    for _ in range(500):
        ranks = np.unique([ord(word) for word in periodic_words()], return_inverse=True)[1].tolist()
        smaller = [next((b for b in range(a + 1, len(ranks)) if ranks[b:] < ranks[a:]), len(ranks)) for a in range(len(ranks))]
        assert lyndon_lengths(ranks) == [b - a for a, b in enumerate(smaller)]


def test_runs_against_all_periods(spark):
    for _ in range(1500):
        words = periodic_words()
        for limits in ((6, 4), (4, 3)):
            got = [(s, p, n) for s, n, p in runs(np.array([ord(word) for word in words], np.int64), *limits).tolist()]
            assert sorted(got) == plain_runs(words, *limits)
    texts = [" ".join(periodic_words()) for _ in range(300)]
    rows = [*enumerate(texts), *((1000 + k, text) for k, text in enumerate(ODD_TEXTS)), (1, texts[0]), (None, "a a a a a a")]
    found = collapse_runs(spark, table(spark, rows)).collect()
    assert len(found) == len(rows)
    wanted = []
    for k, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        every = plain_runs(words, 6, 4) if len(words) < 100 else [(0, 1, len(words))]
        gone = {at for start, period, length in every for at in range(start + period, start + length)}
        wanted.append((k, [(s, n, p) for s, p, n in every], " ".join(word for at, word in enumerate(words) if at not in gone)))
    got = [(r.doc_id, sorted((x.start, x.length, x.period) for x in r.runs), r.collapsed) for r in found]
    assert sorted(map(repr, got)) == sorted(map(repr, wanted))
    assert all([*r.runs] == sorted(r.runs, key=lambda x: (x.start, x.period)) for r in found)
    assert collapse_runs(spark, table(spark, [])).count() == 0


def plain_edits(turns):
    """Cheapest edits by trying all, in order of cost and letters."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, spoken = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch(r"(s?(ua)+)?", spoken):
            return cost, edits
        if (at, spoken[-1:]) in seen:
            continue
        seen.add((at, spoken[-1:]))
        ways = [("I", 3, at, role) for role in "ua"]
        if at < len(turns):
            initial, gone, broken = turns[at]
            ways.append(("D", 4, at + 1, ""))
            if not gone:
                ways += [("K", 3 * broken, at + 1, initial), *(("R", 3 + 3 * broken, at + 1, role) for role in "ua")]
        for letter, more, to, role in ways:
            if re.fullmatch(r"s?(ua)*u?", spoken + role):
                heapq.heappush(heap, (cost + more, edits + letter, to, spoken + role))


def test_edits_against_all_ways():
    for _ in range(4000):
        turns = [(RNG.choice("suauauax"), RNG.random() < 0.15, RNG.random() < 0.2) for _ in range(RNG.randint(0, 9))]
        assert cheapest_edits(turns) == plain_edits(turns)


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 3, "assistant", "Because."), (1, 3, "assistant", "Because."),
        (2, 0, "assistant", "Hello."), (2, 1, "user", "and then"),
        (3, None, None, None), (3, 5, "user", " \n"),
        (None, 1, "user", "Who?"), (None, 2, "tool", "Me."),
    ]
    turns = spark.createDataFrame([(*row, 1, "x") for row in rows], "conv_id long, turn int, role string, text string, audit int, cost string")
    found = {r.conv_id: r for r in repair_conversations(spark, turns).collect()}
    assert {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in found.items()} == {
        1: (1, 0, 1, 0, 1, 4, "KKKD"),
        2: (0, 0, 0, 1, 0, *plain_edits([("a", False, False), ("u", False, True)])),
        3: (0, 2, 0, 0, 1, 8, "DD"),
        None: (0, 0, 0, 0, 1, 3, "KR"),
    }
    assert [tuple(t) for t in found[1].repaired] == [("system", "Be brief."), ("user", "Why?"), ("assistant", "Because.")]
    assert [tuple(t) for t in found[None].repaired] == [("user", "Who?"), ("assistant", "Me.")]
    assert found[3].repaired == []
    assert repair_conversations(spark, turns.limit(0)).count() == 0


def test_long_conversation(spark):
    turns = spark.range(20001).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    row = repair_conversations(spark, turns).first()
    assert (row.cost, len(row.audit), row.audit[-1]) == (3, 20002, "I")
