"""Phrase mining against counting every phrase. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ridelake.llm import phrases


def words_by_piece(text):
    lowered = re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")
    return [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered)]


def expected(rows, least, top):
    counts, totals, found = defaultdict(Counter), Counter(), []
    for _, text, lang, _ in rows:
        for words in words_by_piece(text):
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                for at in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[at : at + size])] += 1
    for lang, seen in counts.items():
        longer, scored = Counter(), []
        often = {phrase: a for phrase, a in seen.items() if len(phrase) > 1 and a >= least}
        for phrase, a in often.items():
            for size in range(2, len(phrase)):
                for at in range(len(phrase) - size + 1):
                    part = phrase[at : at + size]
                    longer[part] = max(longer[part], a)
        for phrase, a in often.items():
            if longer[phrase] < a:
                cuts = [(phrase[:k], phrase[k:]) for k in range(1, len(phrase))]
                score, k = min((1000 * a * totals[lang] // (seen[x] * seen[y]), k) for k, (x, y) in enumerate(cuts))
                scored.append((-score, -a, " ".join(phrase).encode(), seen[cuts[k][0]], seen[cuts[k][1]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return found


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(2)
    common = "the of New york city É x a\x00b 12".split(" ")
    made = [None, "", "...", "one", "a, b", "x" * 9000, "the\tthe the the the the the"]
    for _ in range(300):
        made.append("".join(pick.choice(common) + pick.choice([" ", " ", "  ", "\t", ". ", "\r\n"]) for _ in range(pick.randint(1, 60))))
    made += ["in the city of New York we trust"] * 30
    return [(i if i % 9 else None, text, pick.choice(["en", "en", "fr", None]), None) for i, text in enumerate(made)]


def test_a_long_text_is_worked_on_in_blocks(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK", 7)
    monkeypatch.setattr(phrases, "CHUNK", 50)
    text = " ".join(text for _, text, _, _ in rows if text)
    ids, words = phrases._word_ids([text.encode()])
    assert [words[i] for i in ids if i] == [word.encode() for piece in words_by_piece(text) for word in piece]
    known = phrases.np.full(1 << 10, 2**64 - 1, phrases.np.uint64)
    got = Counter()
    for batch in phrases._named_candidates("en", [text.encode()], known, known):
        for row in batch.to_pylist():
            got[row["phrase"]] += row["count"]
    want = Counter()
    for piece in words_by_piece(text):
        want[""] += len(piece)
        want.update(" ".join(piece[at : at + size]) for size in range(1, 6) for at in range(len(piece) - size + 1))
    assert got == want
