"""Run detection against a plain search of every period; all rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from streamsift.llm import periodic_runs
from streamsift.llm.periodic_runs import LEAST, TIMES, collapse, find_runs


def plain_search(words):
    found = []
    for period in range(1, len(words) // TIMES + 1):
        place = period
        while place < len(words):
            first = place
            while place < len(words) and words[place] == words[place - period]:
                place += 1
            start, length = first - period, place - first + period
            stretch = words[start : start + length]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if length >= max(LEAST, TIMES * period) and not smaller:
                found.append((start, length, period))
            place += 1
    return sorted(found)


def made_up_texts(count):
    draw = random.Random(11)
    for _ in range(count):
        letters = draw.randint(1, 5)
        words = [b"%d" % draw.randrange(letters) for _ in range(draw.randint(0, 90))]
        if words and draw.random() < 0.7:
            first, period = draw.randrange(len(words)), draw.randint(1, 20)
            unit = words[first : first + period]
            words[first:] = (unit * draw.randint(3, 6))[: draw.randint(3, 100)] + words[first + period :]
        yield words


def test_runs_match_a_plain_search():
    kinds = set()
    for words in made_up_texts(3000):
        runs = find_runs(words)
        assert runs == plain_search(words), words
        kinds |= {period for _, _, period in runs}
    assert len(kinds) > 10


def test_every_run_lies_in_one_stretch_handed_to_the_automaton():
    for words in made_up_texts(1000):
        stretches = periodic_runs.candidates(words)
        assert all(any(a <= start and start + length <= b for a, b in stretches) for start, length, _ in plain_search(words))


def test_collapsing_keeps_the_first_period_of_each_run():
    words = b"so we said no no no no no no no and a b a b a b a b c".split()
    assert collapse(words, find_runs(words)) == b"so we said no and a b c"


def test_very_long_texts_take_time_in_proportion():
    period = [b"%d" % k for k in range(5000)]
    assert find_runs([b"word"] * 100_000) == [(0, 100_000, 1)]
    assert find_runs([b"start"] + period * 10 + [b"end"]) == [(1, 50_000, 5000)]


def test_digest_of_odd_rows(spark):
    texts = {1: None, 2: "", 3: " \n\t ", 4: "a\u00a0b " * 7, 5: "x y z", 6: "go " * 9 + "on"}
    rows = [(i, t, "clash") for i, t in texts.items()] + [(None, "hey " * 6, "clash"), (6, texts[6], "clash")]
    found = periodic_runs.run_digest(spark.createDataFrame(rows, "doc_id bigint, text string, r string")).collect()
    assert len(found) == len(rows)
    got = {r.doc_id: r for r in found}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert [tuple(got[6])[1:6], tuple(got[4])[1:6]] == [(1, 0, 9, 1, 9000), (1, 0, 7, 1, 7000)]
    assert (got[6].runs_sha256, got[6].collapsed_sha256) == (sha("0,9,1\n"), sha("go on"))
    for i in (1, 2, 3):
        assert tuple(got[i])[1:] == (0, None, None, None, None, sha(""), sha(""))
    assert got[5].collapsed_sha256 == sha("x y z") and got[None].n_runs == 1
